-- uses: landed_fields
WITH judged AS (
    SELECT line.row_id, line.file_name, line.fields AS f,
        CASE
            WHEN header.line_text <> 'transaction_id,account_id,transaction_date,transaction_type,category,'
                || 'amount,balance_after,channel,is_reversed' THEN 'bad_header'
            WHEN f IS NULL OR len(f) <> 9 THEN 'bad_shape'
            WHEN coalesce(trim(f[1], ' '), '') = '' OR coalesce(trim(f[2], ' '), '') = '' THEN 'blank_id'
            WHEN try_cast(f[3] AS DATE) IS NULL OR f[3] < '0001'
                OR NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_date'
            WHEN NOT regexp_full_match(coalesce(f[6], ''), '-?[0-9]{1,16}(\.[0-9]{1,2})?')
                OR NOT regexp_full_match(coalesce(f[7], '0'), '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'bad_amount'
            WHEN coalesce(f[9], '') NOT IN ('0', '1') THEN 'bad_flag'
        END AS reject_reason,
        if(reject_reason IS NULL, f, NULL) AS kept
    FROM landed_fields line
    JOIN landed_fields header ON header.file_name = line.file_name AND header.is_header
    WHERE NOT line.is_header
)
SELECT row_id, file_name, reject_reason,
    kept[1] AS transaction_id,
    kept[2] AS account_id,
    kept[3]::DATE AS transaction_date,
    kept[4] AS transaction_type,
    kept[5] AS category,
    kept[6]::DECIMAL(18, 2) AS amount,
    kept[7]::DECIMAL(18, 2) AS balance_after,
    kept[8] AS channel,
    kept[9]::INT AS is_reversed
FROM judged
