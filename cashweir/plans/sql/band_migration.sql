-- uses: monthly_loan_scores
SELECT later.year_month, earlier.risk_band AS from_band, later.risk_band AS to_band,
    count(*) AS loans,
    coalesce(sum(later.outstanding_balance), 0)::DECIMAL(28, 2) AS exposure,
    loans / sum(loans) OVER (PARTITION BY later.year_month, from_band) AS migration_rate
FROM monthly_loan_scores earlier
JOIN monthly_loan_scores later
    ON later.loan_id = earlier.loan_id AND date_diff('month', earlier.snapshot_date, later.snapshot_date) = 1
GROUP BY later.year_month, from_band, to_band
