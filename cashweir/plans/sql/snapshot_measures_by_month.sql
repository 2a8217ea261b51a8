-- uses: clean_customers, current_accounts, month_end_snapshots, reporting_months
WITH slices AS (
    SELECT grouping(region) = 0 AS by_region, grouping(segment) = 0 AS by_segment, region, segment, count(*) AS customers
    FROM clean_customers
    GROUP BY CUBE (region, segment)
), balances AS (
    SELECT *, strftime(snapshot_date, '%Y-%m') AS taken_in
    FROM balance_snapshots
    WHERE trim(account_id, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY account_id, taken_in ORDER BY snapshot_date DESC, row_id DESC) = 1
), taken AS (
    SELECT facts.*, region AS its_region, segment AS its_segment, c.customer_id IS NOT NULL AS known
    FROM (
        SELECT taken_in, customer_id, account_id, closing_balance FROM balances LEFT JOIN current_accounts USING (account_id)
        UNION ALL BY NAME
        SELECT year_month AS taken_in, customer_id, loan_id, outstanding_balance, days_past_due FROM month_end_snapshots
    ) facts
    LEFT JOIN clean_customers c ON c.customer_id = facts.customer_id
)
SELECT year_month, by_region, by_segment, region, segment,
    count(account_id) AS reported_accounts,
    coalesce(sum(closing_balance), 0)::DECIMAL(28, 2) AS total_balance,
    count(loan_id) AS loans,
    coalesce(sum(outstanding_balance), 0)::DECIMAL(28, 2) AS total_exposure,
    coalesce(sum(outstanding_balance) FILTER (days_past_due >= 30), 0)::DECIMAL(28, 2) AS exposure_30plus_dpd
FROM (FROM slices, reporting_months)
LEFT JOIN taken ON taken_in = year_month
    AND (NOT by_region OR known AND its_region IS NOT DISTINCT FROM region)
    AND (NOT by_segment OR known AND its_segment IS NOT DISTINCT FROM segment)
GROUP BY year_month, by_region, by_segment, region, segment
