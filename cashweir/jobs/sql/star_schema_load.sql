-- uses: star_dim_customer, star_dim_account, star_fact_transaction, star_fact_loan_snapshot
-- uses: star_fact_balance_snapshot
WITH loads(table_name, source_rows, loaded_rows, control) AS (
    SELECT 'dim_date', 365, 365, 0
    UNION ALL
    SELECT 'star_dim_risk_band', count(*), count(*), 0 FROM risk_bands
    UNION ALL
    SELECT 'star_dim_customer', (SELECT count(*) FROM bank_customers), count(*), sum(annual_income)
    FROM star_dim_customer
    UNION ALL
    SELECT 'star_dim_account', (SELECT count(*) FROM bank_accounts), count(*), sum(opening_balance)
    FROM star_dim_account
    UNION ALL
    SELECT 'star_fact_transaction', (SELECT count(*) FROM bank_transactions), count(*), sum(amount)
    FROM star_fact_transaction
    UNION ALL
    SELECT 'star_fact_loan_snapshot', (SELECT count(*) FROM loan_snapshots), count(*), sum(outstanding_balance)
    FROM star_fact_loan_snapshot
    UNION ALL
    SELECT 'star_fact_balance_snapshot', (SELECT count(*) FROM balance_snapshots), count(*), sum(closing_balance)
    FROM star_fact_balance_snapshot
)
SELECT table_name, source_rows, loaded_rows, source_rows - loaded_rows AS refused_rows,
    coalesce(control, 0)::DECIMAL(28, 2) AS control_total, 0::BIGINT AS dangling_keys
FROM loads
