-- uses: band_migration, monthly_loan_scores, band_actions
WITH RECURSIVE rates AS (
    SELECT from_band, to_band, sum(loans) / sum(sum(loans)) OVER (PARTITION BY from_band) AS rate
    FROM band_migration
    GROUP BY from_band, to_band
    UNION ALL
    SELECT risk_band, risk_band, if(risk_band IN (SELECT from_band FROM band_migration), 0, 1)
    FROM band_actions
), forecast(months_ahead, risk_band, expected_loans) AS (
    SELECT 0, risk_band,
        (count(*) FILTER (year_month = (SELECT max(year_month) FROM monthly_loan_scores)))::DOUBLE
    FROM band_actions
    LEFT JOIN monthly_loan_scores USING (risk_band)
    GROUP BY risk_band
    UNION ALL
    SELECT months_ahead + 1, to_band, sum(expected_loans * rate)
    FROM forecast
    JOIN rates ON from_band = risk_band
    WHERE months_ahead < 12
    GROUP BY months_ahead, to_band
)
SELECT * FROM forecast
