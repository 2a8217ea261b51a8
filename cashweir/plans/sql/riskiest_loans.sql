-- Each borrower's best-ranked profile row, with the number and exposure of all their rows.
-- uses: customer_risk_profile
SELECT *,
    count(*) OVER borrower AS loan_count,
    coalesce(sum(outstanding_balance) OVER borrower, 0)::DECIMAL(28, 2) AS exposure,
    bool_or(risk_band IN ('High', 'Critical')) OVER borrower AS high_risk
FROM customer_risk_profile
WINDOW borrower AS (PARTITION BY customer_id)
QUALIFY risk_rank = min(risk_rank) OVER borrower
