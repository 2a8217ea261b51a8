-- uses: landing_schema_enforcement, current_accounts
WITH lines AS (
    SELECT line.*, a.account_id IS NOT NULL AS known,
        count(transaction_id) OVER (PARTITION BY file_name, transaction_id) > 1 AS repeated
    FROM landing_schema_enforcement line
    LEFT JOIN current_accounts a ON a.account_id = line.account_id
)
SELECT file_name,
    count(row_id) AS data_lines,
    count(reject_reason) AS rejected_lines,
    count(DISTINCT transaction_id) FILTER (repeated) AS repeated_ids,
    count(account_id) FILTER (NOT known) AS unknown_account_lines,
    if(rejected_lines + repeated_ids + unknown_account_lines = 0, 'PUBLISHED', 'HELD') AS status,
    if(status = 'PUBLISHED', data_lines, 0) AS published_rows,
    if(status = 'PUBLISHED', coalesce(sum(amount), 0), 0)::DECIMAL(28, 2) AS published_amount
FROM (SELECT DISTINCT file_name FROM landing_lines)
LEFT JOIN lines USING (file_name)
GROUP BY file_name
