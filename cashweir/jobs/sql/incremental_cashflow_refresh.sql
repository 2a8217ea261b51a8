-- Sixty is divisible by every window length, so sixty times an average is exact.
-- uses: incremental_transaction_load, current_accounts, clean_customers
WITH postings AS (
    SELECT customer_id, strftime(transaction_date, '%Y-%m') AS year_month, amount,
        unnest(if(source_file IS NULL, ['first', 'refreshed'], ['refreshed'])) AS version
    FROM incremental_transaction_load
    JOIN current_accounts USING (account_id)
    JOIN clean_customers USING (customer_id)
    WHERE is_reversed = 0 AND amount IS NOT NULL AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-07-31'
), versions AS (
    SELECT version, customer_id, year_month,
        sum(greatest(amount, 0))::DECIMAL(28, 2) AS inflows,
        sum(greatest(-amount, 0))::DECIMAL(28, 2) AS outflows,
        sum(amount)::DECIMAL(28, 2) AS net_cashflow,
        sum(net_cashflow) OVER three / count(*) OVER three AS rolling_3m_avg_net,
        sum(outflows) OVER six / count(*) OVER six AS rolling_6m_avg_outflows,
        [inflows, outflows, sum(net_cashflow) OVER three * (60 // count(*) OVER three),
            sum(outflows) OVER six * (60 // count(*) OVER six)] AS exact_figures
    FROM postings
    GROUP BY version, customer_id, year_month
    WINDOW three AS (PARTITION BY version, customer_id ORDER BY year_month ROWS 2 PRECEDING),
        six AS (PARTITION BY version, customer_id ORDER BY year_month ROWS 5 PRECEDING)
)
SELECT * EXCLUDE (version, exact_figures),
    CASE lag(exact_figures) OVER (PARTITION BY customer_id, year_month ORDER BY version) = exact_figures
        WHEN true THEN 'unchanged' WHEN false THEN 'updated' ELSE 'inserted' END AS change_kind
FROM versions
QUALIFY version = 'refreshed'
