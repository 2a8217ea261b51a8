-- uses: keyed_deliveries
SELECT source_table, key_id, snapshot_date,
    count(*) AS duplicate_count,
    count(DISTINCT version) AS version_count,
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id
FROM keyed_deliveries
WHERE trim(key_id, ' ') <> ''
GROUP BY ALL
HAVING count(*) > 1
