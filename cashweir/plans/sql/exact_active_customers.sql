-- uses: customer_postings
SELECT grouping(year_month) = 0 AS by_month, grouping(region) = 0 AS by_region, year_month, region,
    count(*) AS posting_count,
    count(DISTINCT customer_id) AS active_customers
FROM customer_postings
WHERE in_year
GROUP BY CUBE (year_month, region)
