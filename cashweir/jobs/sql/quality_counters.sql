-- uses: clean_customers, delivery_monitor, gross_reconciliation, customer_risk_profile
SELECT
    (SELECT count(*) FROM bank_customers) AS raw_customer_rows,
    (SELECT count(*) FROM clean_customers) AS valid_customers,
    coalesce(sum(raw_rows), 0)::BIGINT AS raw_transaction_rows,
    coalesce(sum(new_rows), 0)::BIGINT AS clean_transaction_rows,
    coalesce(sum(blank_id_rows), 0)::BIGINT AS blank_transaction_ids,
    coalesce(sum(duplicate_rows), 0)::BIGINT AS duplicate_transactions_removed,
    coalesce(sum(imputed_rows), 0)::BIGINT AS missing_categories_imputed,
    (SELECT count(*) FROM gross_reconciliation WHERE status = 'FAIL') AS reconciliation_failures,
    (SELECT count(*) FROM customer_risk_profile WHERE top_5pct_flag = 1) AS top_5pct_customers
FROM delivery_monitor
