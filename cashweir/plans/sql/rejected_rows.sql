-- uses: keyed_deliveries
SELECT source_table, row_id, 'blank_id' AS reason, NULL::BIGINT AS kept_row_id
FROM keyed_deliveries
WHERE coalesce(trim(key_id, ' '), '') = ''
UNION ALL
SELECT source_table, row_id,
    if(source_table = 'bank_transactions', 'duplicate', 'superseded'),
    if(source_table = 'bank_transactions', min(row_id) OVER same_key, max(row_id) OVER same_key) AS kept
FROM keyed_deliveries
WHERE trim(key_id, ' ') <> ''
WINDOW same_key AS (PARTITION BY source_table, key_id, snapshot_date)
QUALIFY row_id <> kept
