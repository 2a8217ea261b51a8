-- uses: loan_risk_scores
SELECT loan_id, risk_score, risk_band_key, band.risk_band, sort_order,
    band.risk_band IS NOT DISTINCT FROM loan.risk_band AS agrees
FROM loan_risk_scores loan
LEFT JOIN risk_bands band ON risk_score BETWEEN minimum_score AND maximum_score
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY risk_band_key) = 1
