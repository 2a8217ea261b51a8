-- uses: monthly_loan_scores, clean_customers, band_actions
WITH shares AS (
    SELECT segment, year_month, band.risk_band, count(*) AS loans,
        (count(*) FILTER (score.risk_band = band.risk_band) + 0.5) / (count(*) + 2) AS p,
        min(year_month) OVER (PARTITION BY segment) AS baseline_month,
        arg_min(p, year_month) OVER (PARTITION BY segment, band.risk_band) AS q
    FROM monthly_loan_scores score
    JOIN clean_customers USING (customer_id), band_actions band
    GROUP BY segment, year_month, band.risk_band
)
SELECT segment, year_month, baseline_month, loans, sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY ALL
