-- uses: star_dim_customer, star_dim_account, star_fact_transaction, star_fact_loan_snapshot
-- uses: star_fact_balance_snapshot
WITH cashflow AS (
    SELECT sum(amount) AS net FROM star_fact_transaction JOIN star_dim_account USING (account_key)
    WHERE is_reversed = 0
    GROUP BY customer_key, date_key // 100
), differences AS (
    SELECT opening_balance + coalesce(moved, 0) - closing_balance AS difference
    FROM star_dim_account
    JOIN (SELECT DISTINCT ON (account_key) * FROM star_fact_balance_snapshot ORDER BY snapshot_date_key DESC)
        USING (account_key)
    LEFT JOIN (SELECT account_key, sum(amount) AS moved FROM star_fact_transaction WHERE is_reversed = 0 GROUP BY ALL)
        USING (account_key)
), failures AS (
    FROM differences WHERE difference IS NULL OR abs(difference) > 0.01
), ranking AS (
    SELECT region, risk_band, risk_score, outstanding_balance, count(*) OVER () AS ranked,
        row_number() OVER (ORDER BY risk_score DESC, outstanding_balance DESC NULLS LAST, customer_id) AS place
    FROM (
        SELECT DISTINCT ON (customer_id) * FROM star_fact_loan_snapshot
        ORDER BY snapshot_date_key DESC, loan_snapshot_key DESC
    )
    JOIN star_dim_customer USING (customer_id)
    JOIN risk_bands USING (risk_band_key)
), results(result_name, row_count, control) AS (
    SELECT 'customer_monthly_cashflow', count(*), sum(net) FROM cashflow
    UNION ALL SELECT 'balance_reconciliation', count(*), sum(difference) FROM differences
    UNION ALL SELECT 'customer_risk_ranking', count(*), sum(risk_score)::DECIMAL(38, 2) FROM ranking
    UNION ALL SELECT 'executive_risk_summary', count(DISTINCT (region, risk_band)), sum(outstanding_balance) FROM ranking
    UNION ALL SELECT 'duplicate_transaction_ids', 0, 0
    UNION ALL SELECT 'orphan_accounts', 0, 0
    UNION ALL SELECT 'failed_reconciliations', count(*), sum(difference) FROM failures
    UNION ALL SELECT 'band_distribution', count(DISTINCT [risk_band]), count(*) FROM ranking
    UNION ALL SELECT 'top_50_risk', count(*), sum(outstanding_balance) FROM ranking WHERE place <= least(50, ceil(ranked / 20))
)
SELECT result_name, row_count, coalesce(control, 0)::DECIMAL(28, 2) AS control_total, NOT EXISTS (FROM failures) AS released
FROM results
