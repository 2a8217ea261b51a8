-- uses: default_outcomes, monthly_loan_scores
SELECT year_month, o.risk_band,
    count(*) AS cases,
    sum(defaulted)::BIGINT AS default_count,
    avg(defaulted) AS default_rate,
    sum(o.risk_score) / count(*) AS average_risk_score,
    coalesce(sum(outstanding_balance), 0)::DECIMAL(28, 2) AS exposure,
    coalesce(sum(outstanding_balance) FILTER (defaulted = 1), 0)::DECIMAL(28, 2) AS defaulted_exposure
FROM default_outcomes o
JOIN monthly_loan_scores USING (loan_id, year_month)
GROUP BY ALL
