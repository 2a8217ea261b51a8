-- uses: clean_customers, customer_postings, reporting_days
WITH days AS (
    SELECT grid.region, calendar_date, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_cashflow,
        (calendar_date - INTERVAL 3 MONTH)::DATE AS earlier,
        if(calendar_date = last_day(calendar_date), last_day(earlier), earlier) AS anchor
    FROM (
        SELECT region, unnest((SELECT list(calendar_date) FROM reporting_days)) AS calendar_date
        FROM (SELECT DISTINCT region FROM clean_customers)
    ) grid
    LEFT JOIN customer_postings p ON p.region IS NOT DISTINCT FROM grid.region AND transaction_date = calendar_date
    GROUP BY grid.region, calendar_date
)
SELECT this.region, this.calendar_date, this.net_cashflow,
    sum(other.net_cashflow)::DECIMAL(28, 2) AS rolling_3m_net_cashflow
FROM days this
JOIN days other ON other.region IS NOT DISTINCT FROM this.region
    AND other.calendar_date > this.anchor AND other.calendar_date <= this.calendar_date
GROUP BY ALL
