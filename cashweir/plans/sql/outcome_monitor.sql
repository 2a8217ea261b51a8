-- uses: customer_risk_profile, band_actions
SELECT region, segment, band.risk_band, band.recommended_action,
    count(*) FILTER (loan.risk_band = band.risk_band) AS loans,
    loans / count(*) AS band_rate,
    sum(loans) OVER (PARTITION BY band.risk_band) / sum(loans) OVER () AS overall_rate,
    band_rate / nullif(overall_rate, 0) AS rate_ratio
FROM customer_risk_profile loan, band_actions band
GROUP BY region, segment, band.risk_band, band.recommended_action
