-- uses: clean_customers, current_accounts, current_loans, clean_transactions
SELECT table_name, row_count, coalesce(amount, 0)::DECIMAL(28, 2) AS control_total
FROM (
    SELECT 'customers' AS table_name, count(*) AS row_count, sum(annual_income) AS amount FROM clean_customers
    UNION ALL SELECT 'accounts', count(*), sum(opening_balance) FROM current_accounts
    UNION ALL SELECT 'loans', count(*), sum(outstanding_balance) FROM current_loans
    UNION ALL SELECT 'transactions', count(*), sum(amount) FROM clean_transactions
    UNION ALL SELECT 'balance_snapshots', count(*), sum(closing_balance) FROM balance_snapshots
    UNION ALL SELECT 'loan_snapshots', count(*), sum(outstanding_balance) FROM loan_snapshots
    WHERE trim(loan_id, ' ') <> ''
)
