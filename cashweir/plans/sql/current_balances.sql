SELECT *
FROM balance_snapshots
QUALIFY row_id = max(row_id) OVER (PARTITION BY account_id, snapshot_date)
