-- The dimension after one load into an empty table.
SELECT min(row_id) OVER deliveries AS customer_key, * EXCLUDE (row_id, load_date), row_id,
    min(load_date) OVER deliveries AS first_load_date,
    max(load_date) OVER deliveries AS last_load_date
FROM bank_customers
WHERE trim(customer_id, ' ') <> ''
WINDOW deliveries AS (PARTITION BY customer_id)
QUALIFY row_id = max(row_id) OVER deliveries
