-- Every landed line with its unquoted fields, which are null if its quoting is broken.
SELECT *,
    row_id = min(row_id) OVER (PARTITION BY file_name) AS is_header,
    CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM landing_lines
