-- uses: clean_customers, band_actions
SELECT DISTINCT o.*,
    CASE
        WHEN coalesce(trim(approved_by, ' '), '') = '' THEN 'not_approved'
        WHEN risk_band IS NULL THEN 'unknown_band'
        WHEN c.customer_id IS NULL THEN 'unknown_customer'
    END AS defect
FROM band_overrides o
LEFT JOIN band_actions ON risk_band = override_band
LEFT JOIN clean_customers c ON c.customer_id = o.customer_id
WHERE defect IS NOT NULL
