SELECT *
FROM bank_accounts
WHERE trim(account_id, ' ') <> ''
QUALIFY row_id = max(row_id) OVER (PARTITION BY account_id)
