-- uses: customer_risk_profile
SELECT risk_rank, loan_id, customer_id, region, segment, outstanding_balance, days_past_due,
    risk_score, risk_band, recommended_action,
    coalesce(sum(outstanding_balance) OVER (ORDER BY risk_rank), 0)::DECIMAL(28, 2) AS cumulative_exposure,
    cumulative_exposure / nullif(sum(outstanding_balance) OVER (), 0) AS cumulative_share
FROM customer_risk_profile
QUALIFY top_5pct_flag = 1
