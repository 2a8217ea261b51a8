-- uses: clean_customers, rolling_3m_cashflow
SELECT year_month, region, segment,
    count(*) AS customers,
    count(*) FILTER (improving) AS customers_improving,
    avg(improving::INT) AS improving_rate
FROM rolling_3m_cashflow
JOIN clean_customers USING (customer_id)
GROUP BY ALL
