-- uses: customer_risk_ranking
SELECT risk_band, min(risk_score) AS min_score, max(risk_score) AS max_score, count(*) AS customers,
    (rank() OVER (ORDER BY min_score DESC))::INT AS list_position
FROM customer_risk_ranking
GROUP BY risk_band
