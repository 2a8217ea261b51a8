-- The transactions whose account belongs to a known customer.
-- uses: clean_transactions, current_accounts, clean_customers
SELECT t.*, c.customer_id, c.region, c.segment,
    greatest(t.amount, 0) AS money_in,
    greatest(-t.amount, 0) AS money_out,
    strftime(t.transaction_date, '%Y-%m') AS year_month,
    t.transaction_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AS in_year
FROM clean_transactions t
JOIN current_accounts a ON a.account_id = t.account_id
JOIN clean_customers c ON c.customer_id = a.customer_id
