-- uses: landed_fields
WITH header_fields AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1) AS place, unnest(fields) AS column_name
    FROM landed_fields
    WHERE is_header
), cells AS (
    SELECT header_fields.*, line.row_id, line.fields[place] AS cell
    FROM header_fields
    LEFT JOIN landed_fields line
        ON line.file_name = header_fields.file_name AND NOT line.is_header AND len(line.fields) = width
)
SELECT file_name, place::INT AS column_position, column_name,
    CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'number'
        WHEN bool_and(regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell >= '0001')
            AND count(try_cast(cell AS DATE)) = count(cell) THEN 'date'
        ELSE 'text'
    END AS inferred_type,
    count(cell) AS filled_values,
    count(row_id) - count(cell) AS null_values,
    coalesce(column_name = ['transaction_id', 'account_id', 'transaction_date', 'transaction_type', 'category',
        'amount', 'balance_after', 'channel', 'is_reversed'][place], false) AS as_expected
FROM cells
GROUP BY file_name, place, column_name
