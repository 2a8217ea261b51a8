-- uses: customer_risk_profile, current_loans, risk_measures_by_slicer, executive_risk_summary
WITH figures(source_name, customers, exposure) AS (
    SELECT 'risk_profile', count(DISTINCT customer_id), coalesce(sum(outstanding_balance), 0)
    FROM customer_risk_profile
    UNION ALL
    SELECT 'loan_extract', count(DISTINCT customer_id) FILTER (trim(customer_id, ' ') <> ''),
        coalesce(sum(outstanding_balance), 0)
    FROM current_loans
    UNION ALL
    SELECT 'report_cards', total_customers, total_exposure
    FROM risk_measures_by_slicer
    WHERE NOT by_region AND NOT by_segment
    UNION ALL
    SELECT 'executive_summary', coalesce(sum(customers), 0)::BIGINT, coalesce(sum(exposure), 0)
    FROM executive_risk_summary
)
SELECT this.source_name, this.customers, this.exposure::DECIMAL(28, 2) AS exposure,
    this.customers - base.customers AS customer_gap,
    (this.exposure - base.exposure)::DECIMAL(28, 2) AS exposure_gap,
    if(customer_gap = 0 AND exposure_gap = 0, 'PASS', 'FAIL') AS status
FROM figures this
JOIN figures base ON base.source_name = 'risk_profile'
