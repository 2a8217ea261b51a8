SELECT day::DATE AS calendar_date
FROM generate_series(DATE '2025-07-01', DATE '2026-06-30', INTERVAL 1 DAY) days(day)
