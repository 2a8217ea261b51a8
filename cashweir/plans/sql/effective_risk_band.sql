-- uses: loan_risk_scores, band_actions
SELECT loan_id, customer_id, risk_band AS model_band, coalesce(override_band, risk_band) AS effective_band,
    override_id, approved_by
FROM loan_risk_scores
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) *
    FROM band_overrides
    WHERE decided_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
        AND (expires_on IS NULL OR expires_on >= DATE '2026-06-30')
        AND trim(approved_by, ' ') <> ''
        AND override_band IN (SELECT risk_band FROM band_actions)
    ORDER BY decided_at DESC, override_id DESC
) USING (customer_id)
