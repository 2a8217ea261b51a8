-- uses: customer_risk_profile, dpd_buckets
SELECT dpd_bucket, bucket_order,
    count(loan_id) AS loans,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(outstanding_balance), 0)::DECIMAL(28, 2) AS exposure,
    (sum(exposure) OVER (ORDER BY bucket_order))::DECIMAL(28, 2) AS cumulative_exposure,
    exposure / nullif(sum(exposure) OVER (), 0) AS exposure_share
FROM dpd_buckets
LEFT JOIN customer_risk_profile ON days_past_due BETWEEN from_days AND to_days
GROUP BY dpd_bucket, bucket_order
