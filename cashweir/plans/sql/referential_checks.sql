-- uses: reporting_days
WITH pointers(source_table, column_name, dimension, target) AS (
    SELECT 'bank_accounts', 'customer_id', 'customer', customer_id FROM bank_accounts
    UNION ALL SELECT 'bank_loans', 'customer_id', 'customer', customer_id FROM bank_loans
    UNION ALL SELECT 'loan_snapshots', 'customer_id', 'customer', customer_id FROM loan_snapshots
    UNION ALL SELECT 'bank_transactions', 'account_id', 'account', account_id FROM bank_transactions
    UNION ALL SELECT 'balance_snapshots', 'account_id', 'account', account_id FROM balance_snapshots
    UNION ALL SELECT 'bank_transactions', 'transaction_date', 'day', transaction_date FROM bank_transactions
    UNION ALL SELECT 'balance_snapshots', 'snapshot_date', 'day', snapshot_date::VARCHAR FROM balance_snapshots
    UNION ALL SELECT 'loan_snapshots', 'snapshot_date', 'day', snapshot_date::VARCHAR FROM loan_snapshots
), relations(source_table, column_name) AS (
    VALUES ('bank_accounts', 'customer_id'), ('bank_loans', 'customer_id'), ('loan_snapshots', 'customer_id'),
        ('bank_transactions', 'account_id'), ('balance_snapshots', 'account_id'),
        ('bank_transactions', 'transaction_date'), ('balance_snapshots', 'snapshot_date'),
        ('loan_snapshots', 'snapshot_date')
), targets(dimension, target, known) AS (
    SELECT 'customer', customer_id, true FROM bank_customers
    UNION SELECT 'account', account_id, true FROM bank_accounts
    UNION SELECT 'day', calendar_date::VARCHAR, true FROM reporting_days
)
SELECT source_table, column_name,
    count(dimension) AS checked_rows,
    count(dimension) FILTER (coalesce(trim(target, ' '), '') = '') AS blank_rows,
    count(*) FILTER (trim(target, ' ') <> '' AND known IS NULL) AS unmatched_rows,
    count(DISTINCT target) FILTER (trim(target, ' ') <> '' AND known IS NULL) AS unmatched_values,
    if(blank_rows + unmatched_rows = 0, 'PASS', 'FAIL') AS status
FROM relations
LEFT JOIN pointers USING (source_table, column_name)
LEFT JOIN targets USING (dimension, target)
GROUP BY source_table, column_name
