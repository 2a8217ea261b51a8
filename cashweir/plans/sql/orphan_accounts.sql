-- uses: current_accounts, clean_customers, account_movement
SELECT account_id, customer_id,
    if(trim(customer_id, ' ') <> '', 'unknown_customer', 'blank_customer') AS reason,
    opening_balance, posting_count, gross_movement
FROM current_accounts
JOIN account_movement USING (account_id)
ANTI JOIN clean_customers USING (customer_id)
