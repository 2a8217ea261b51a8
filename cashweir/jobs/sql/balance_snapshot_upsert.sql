SELECT account_id, snapshot_date, closing_balance,
    first_value(closing_balance) OVER (PARTITION BY account_id, snapshot_date ORDER BY row_id)
        AS first_reported_balance,
    closing_balance IS DISTINCT FROM first_reported_balance AS restated,
    row_id, load_date
FROM balance_snapshots
WHERE trim(account_id, ' ') <> '' AND snapshot_date IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY account_id, snapshot_date)
