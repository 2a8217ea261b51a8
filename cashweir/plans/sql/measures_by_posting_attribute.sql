-- uses: clean_transactions, customer_postings, clean_customers, reporting_months
WITH sliced AS (
    SELECT by_category, by_channel, if(by_category, t.category, NULL) AS category, if(by_channel, t.channel, NULL) AS channel,
        customer_id, t.amount, date_trunc('month', t.transaction_date)::DATE AS posted
    FROM clean_transactions t LEFT JOIN customer_postings USING (transaction_id),
        unnest([true, false]) a(by_category), unnest([true, false]) b(by_channel)
    WHERE t.amount IS NOT NULL AND t.transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
    UNION ALL BY NAME SELECT false AS by_category, false AS by_channel
), per_customer AS (
    SELECT year_month, by_category, by_channel, category, channel, customer_id,
        sum(greatest(amount, 0)) FILTER (posted = month) AS money_in,
        sum(greatest(-amount, 0)) FILTER (posted = month) AS money_out,
        sum(amount) FILTER (date_diff('month', posted, month) BETWEEN 0 AND 2) AS rolling
    FROM sliced, reporting_months
    GROUP BY ALL
)
SELECT year_month, by_category, by_channel, category, channel,
    coalesce(sum(money_in), 0)::DECIMAL(28, 2) AS inflows,
    coalesce(sum(money_out), 0)::DECIMAL(28, 2) AS outflows,
    (inflows - outflows)::DECIMAL(28, 2) AS net_cashflow,
    net_cashflow / nullif(inflows, 0) AS savings_rate,
    coalesce(sum(rolling), 0)::DECIMAL(28, 2) AS rolling_3m_net_cashflow,
    count(customer_id) FILTER (rolling > 0) AS customers_improving,
    (SELECT count(*) FROM clean_customers) AS total_customers
FROM per_customer
GROUP BY year_month, by_category, by_channel, category, channel
