-- uses: month_end_snapshots, snapshot_scores
SELECT loan_id, year_month, customer_id, snapshot_date, row_id,
    outstanding_balance, utilisation_ratio, days_past_due, missed_payments_12m, affordability_ratio, risk_score,
    CASE WHEN risk_score < 40 THEN 'Low' WHEN risk_score < 60 THEN 'Medium' WHEN risk_score < 75 THEN 'High'
        ELSE 'Critical' END AS risk_band
FROM month_end_snapshots
JOIN snapshot_scores USING (row_id)
