-- DuckDB has no crc32 of its own: register one that takes a text.
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, coalesce(crc32(doc_id::VARCHAR) % 10 = 0, true) AS held_out,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) || ['the end'] AS tokens
    FROM documents
), used AS (
    SELECT line, doc_id, held_out, unnest(tokens) AS token FROM worded
), counts AS (
    SELECT token, count(*) AS seen FROM used WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT count(*) FROM used WHERE NOT held_out) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (SELECT coalesce(sum(seen), 0) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM used LEFT JOIN counts USING (token) GROUP BY line, doc_id, held_out
