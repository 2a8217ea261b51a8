-- uses: monthly_loan_scores
SELECT year_month, count(*) AS loans,
    list(risk_score ORDER BY risk_score)[(count(*) + 1) // 2] AS median_score,
    list(risk_score ORDER BY risk_score)[(19 * count(*) + 19) // 20] AS cutoff_score
FROM monthly_loan_scores
GROUP BY year_month
