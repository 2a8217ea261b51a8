-- uses: current_loans, clean_customers, customer_affordability
SELECT loan_id, customer_id,
    42 * utilisation_ratio::DOUBLE AS utilisation_points,
    25 * least(days_past_due / 90, 1) AS arrears_points,
    18 * least(missed_payments_12m / 4, 1) AS missed_points,
    10 * least(annual_outflows / greatest(annual_inflows, 1) / 1.1, 1) AS affordability_points,
    5 * vulnerability_flag::DOUBLE AS vulnerability_points,
    round(greatest(least(
        utilisation_points + arrears_points + missed_points + affordability_points + vulnerability_points,
    100), 0)::DECIMAL(9, 6), 1)::DECIMAL(5, 1) AS risk_score,
    CASE WHEN risk_score < 40 THEN 'Low' WHEN risk_score < 60 THEN 'Medium' WHEN risk_score < 75 THEN 'High'
        ELSE 'Critical' END AS risk_band
FROM current_loans
JOIN clean_customers USING (customer_id)
JOIN customer_affordability USING (customer_id)
WHERE COLUMNS(['utilisation_ratio', 'days_past_due', 'missed_payments_12m', 'vulnerability_flag']) IS NOT NULL
