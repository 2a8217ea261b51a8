-- uses: monthly_loan_scores
WITH points AS (
    SELECT *,
        unnest(['utilisation', 'arrears', 'missed', 'affordability']) AS factor,
        unnest([42, 25, 18, 10]) AS weight,
        unnest([
            42 * utilisation_ratio::DOUBLE,
            25 * least(days_past_due / 90, 1),
            18 * least(missed_payments_12m / 4, 1),
            10 * least(affordability_ratio / 1.1, 1)
        ])::DECIMAL(24, 6) AS points,
        list_position(['Low', 'Medium', 'High', 'Critical'], risk_band) AS severity
    FROM monthly_loan_scores
)
SELECT this.loan_id, this.year_month, this.customer_id, before.risk_band AS from_band, this.risk_band AS to_band,
    (this.risk_score - before.risk_score)::DECIMAL(5, 1) AS score_rise,
    this.factor AS main_factor,
    (this.points - before.points)::DOUBLE AS main_factor_rise
FROM points this
JOIN points before ON before.loan_id = this.loan_id AND before.factor = this.factor
    AND date_diff('month', before.snapshot_date, this.snapshot_date) = 1
WHERE this.severity > before.severity
QUALIFY row_number() OVER (
    PARTITION BY this.loan_id, this.year_month ORDER BY this.points - before.points DESC, this.weight DESC
) = 1
