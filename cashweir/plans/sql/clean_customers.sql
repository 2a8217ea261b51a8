SELECT * EXCLUDE (row_id, load_date), row_id, count(*) OVER (PARTITION BY customer_id) AS deliveries
FROM bank_customers
WHERE trim(customer_id, ' ') <> ''
QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id)
