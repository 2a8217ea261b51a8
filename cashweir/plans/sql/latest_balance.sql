-- uses: current_accounts
SELECT a.account_id, s.snapshot_date, s.closing_balance,
    count(s.row_id) OVER (PARTITION BY a.account_id) AS snapshot_count,
    (DATE '2026-06-30' - s.snapshot_date)::INT AS age_days
FROM current_accounts a
LEFT JOIN balance_snapshots s ON s.account_id = a.account_id
QUALIFY row_number() OVER (PARTITION BY a.account_id ORDER BY s.snapshot_date DESC NULLS LAST, s.row_id DESC) = 1
