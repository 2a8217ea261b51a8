-- Every raw row of the six extracts, with its business key and a number shared by its exact copies.
WITH stacked AS (
    SELECT 'bank_customers' AS source_table, customer_id AS key_id, * FROM bank_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS source_table, account_id AS key_id, * FROM bank_accounts
    UNION ALL BY NAME SELECT 'bank_loans' AS source_table, loan_id AS key_id, * FROM bank_loans
    UNION ALL BY NAME SELECT 'bank_transactions' AS source_table, transaction_id AS key_id, * FROM bank_transactions
    UNION ALL BY NAME SELECT 'balance_snapshots' AS source_table, account_id AS key_id, * FROM balance_snapshots
    UNION ALL BY NAME SELECT 'loan_snapshots' AS source_table, loan_id AS key_id, * FROM loan_snapshots
)
SELECT source_table, key_id, snapshot_date, unnest(row_ids) AS row_id, list_min(row_ids) AS version
FROM (SELECT * EXCLUDE (row_id, load_date), list(row_id) AS row_ids FROM stacked GROUP BY ALL)
