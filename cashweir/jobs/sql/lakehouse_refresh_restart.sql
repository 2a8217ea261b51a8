-- uses: clean_customers, clean_transactions, balance_reconciliation, customer_monthly_cashflow
-- uses: customer_risk_profile
WITH published(table_name, stage, row_count) AS (
    SELECT 'bank_customers', 'bronze', count(*) FROM bank_customers
    UNION ALL SELECT 'bank_accounts', 'bronze', count(*) FROM bank_accounts
    UNION ALL SELECT 'bank_loans', 'bronze', count(*) FROM bank_loans
    UNION ALL SELECT 'bank_transactions', 'bronze', count(*) FROM bank_transactions
    UNION ALL SELECT 'balance_snapshots', 'bronze', count(*) FROM balance_snapshots
    UNION ALL SELECT 'clean_customers', 'silver', count(*) FROM clean_customers
    UNION ALL SELECT 'clean_transactions', 'silver', count(*) FROM clean_transactions
    UNION ALL SELECT 'balance_reconciliation', 'silver', count(*) FROM balance_reconciliation
    UNION ALL SELECT 'customer_monthly_cashflow', 'gold', count(*) FROM customer_monthly_cashflow
    UNION ALL SELECT 'customer_risk_profile', 'gold', count(*) FROM customer_risk_profile
)
SELECT *, if(stage = 'gold', 2, 1) AS attempt, 1 AS times_published
FROM published
