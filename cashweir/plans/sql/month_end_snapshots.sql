SELECT *, strftime(snapshot_date, '%Y-%m') AS year_month
FROM loan_snapshots
WHERE trim(loan_id, ' ') <> '' AND snapshot_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
QUALIFY row_number() OVER (PARTITION BY loan_id, year_month ORDER BY snapshot_date DESC, row_id DESC) = 1
