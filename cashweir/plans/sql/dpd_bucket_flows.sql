-- uses: month_end_snapshots, dpd_buckets
WITH states AS (
    SELECT loan_id, year_month, outstanding_balance, coalesce(dpd_bucket, 'unknown') AS bucket,
        strftime(snapshot_date + INTERVAL 1 MONTH, '%Y-%m') AS next_month
    FROM month_end_snapshots
    LEFT JOIN dpd_buckets ON days_past_due BETWEEN from_days AND to_days
)
SELECT coalesce(closing.year_month, opening.next_month) AS year_month,
    coalesce(opening.bucket, 'absent') AS from_bucket,
    coalesce(closing.bucket, 'absent') AS to_bucket,
    count(*) AS loans,
    coalesce(sum(opening.outstanding_balance), 0)::DECIMAL(28, 2) AS opening_exposure,
    coalesce(sum(closing.outstanding_balance), 0)::DECIMAL(28, 2) AS closing_exposure
FROM states opening
FULL JOIN states closing ON closing.loan_id = opening.loan_id AND closing.year_month = opening.next_month
WHERE coalesce(closing.year_month, opening.next_month) BETWEEN '2025-08' AND '2026-06'
GROUP BY ALL
