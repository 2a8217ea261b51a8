-- uses: customer_risk_profile, current_loans, clean_customers, current_accounts, customer_postings
SELECT *
FROM (
    SELECT 'bank_loans' AS source_table, row_id, load_date, loan_id AS source_id, customer_id
    FROM current_loans WHERE loan_id IN (SELECT loan_id FROM customer_risk_profile)
    UNION ALL
    SELECT 'bank_customers', row_id, load_date, customer_id, customer_id
    FROM bank_customers WHERE row_id IN (SELECT row_id FROM clean_customers)
    UNION ALL SELECT 'bank_accounts', row_id, load_date, account_id, customer_id FROM current_accounts
    UNION ALL SELECT 'bank_transactions', row_id, load_date, transaction_id, customer_id FROM customer_postings
)
WHERE customer_id IN (SELECT customer_id FROM customer_risk_profile)
