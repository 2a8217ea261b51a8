-- uses: clean_transactions, landing_schema_enforcement
SELECT * EXCLUDE (row_id, load_date), NULL::VARCHAR AS source_file
FROM clean_transactions
UNION ALL
SELECT transaction_id, account_id, transaction_date, transaction_type,
    coalesce(nullif(trim(category, ' '), ''), 'Unclassified'), amount, balance_after, channel, is_reversed, file_name
FROM landing_schema_enforcement
ANTI JOIN clean_transactions USING (transaction_id)
WHERE reject_reason IS NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY transaction_id)
