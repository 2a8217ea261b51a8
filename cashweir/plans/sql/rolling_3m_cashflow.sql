-- uses: clean_customers, customer_postings, reporting_days
SELECT customer_id, year_month,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_cashflow,
    (sum(net_cashflow) OVER (PARTITION BY customer_id ORDER BY year_month ROWS 2 PRECEDING))::DECIMAL(28, 2)
        AS rolling_3m_net_cashflow,
    rolling_3m_net_cashflow > 0 AS improving
FROM (
    SELECT customer_id,
        unnest((SELECT list(DISTINCT strftime(calendar_date, '%Y-%m')) FROM reporting_days)) AS year_month
    FROM clean_customers
)
LEFT JOIN customer_postings USING (customer_id, year_month)
GROUP BY customer_id, year_month
