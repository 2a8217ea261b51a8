-- uses: clean_transactions
SELECT raw.load_date,
    count(*) AS raw_rows,
    count(*) FILTER (coalesce(trim(raw.transaction_id, ' '), '') = '') AS blank_id_rows,
    count(kept.row_id) AS new_rows,
    count(*) FILTER (trim(raw.transaction_id, ' ') <> '' AND kept.row_id IS NULL) AS duplicate_rows,
    count(kept.row_id) FILTER (coalesce(trim(raw.category, ' '), '') = '') AS imputed_rows,
    count(kept.row_id) FILTER (kept.transaction_date IS NULL) AS undated_rows,
    count(*) FILTER (raw.load_date - kept.transaction_date > 7) AS late_rows,
    max(raw.load_date - kept.transaction_date)::INT AS max_delay_days
FROM bank_transactions raw
LEFT JOIN clean_transactions kept ON kept.row_id = raw.row_id
GROUP BY raw.load_date
