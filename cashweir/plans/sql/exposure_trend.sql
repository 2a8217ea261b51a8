-- uses: month_end_snapshots, clean_customers
SELECT year_month, region, segment,
    count(*) AS loans,
    coalesce(sum(outstanding_balance), 0)::DECIMAL(28, 2) AS total_exposure,
    coalesce(sum(outstanding_balance) FILTER (days_past_due >= 30), 0)::DECIMAL(28, 2) AS exposure_30plus_dpd,
    exposure_30plus_dpd / nullif(total_exposure, 0) AS exposure_30plus_dpd_pct
FROM month_end_snapshots
LEFT JOIN clean_customers USING (customer_id)
GROUP BY year_month, region, segment
