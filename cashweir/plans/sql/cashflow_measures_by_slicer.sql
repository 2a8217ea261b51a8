-- uses: customer_postings
SELECT
    grouping(year_month) = 0 AS by_month,
    grouping(region) = 0 AS by_region,
    grouping(segment) = 0 AS by_segment,
    year_month, region, segment,
    coalesce(sum(money_in), 0)::DECIMAL(28, 2) AS inflows,
    coalesce(sum(money_out), 0)::DECIMAL(28, 2) AS outflows,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_cashflow,
    net_cashflow / nullif(inflows, 0) AS savings_rate
FROM customer_postings
WHERE in_year AND amount IS NOT NULL
GROUP BY CUBE (year_month, region, segment)
