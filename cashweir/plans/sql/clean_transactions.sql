SELECT
    transaction_id,
    account_id,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND transaction_date >= '0001'
        THEN try_cast(transaction_date AS DATE) END AS transaction_date,
    transaction_type,
    coalesce(nullif(trim(category, ' '), ''), 'Unclassified') AS category,
    amount, balance_after, channel, is_reversed, row_id, load_date
FROM bank_transactions
WHERE trim(transaction_id, ' ') <> ''
QUALIFY row_id = min(row_id) OVER (PARTITION BY transaction_id)
