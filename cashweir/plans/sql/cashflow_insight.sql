-- uses: customer_monthly_cashflow
SELECT this.customer_id, this.year_month,
    (this.inflows - before.inflows)::DECIMAL(28, 2) AS inflow_change,
    (this.outflows - before.outflows)::DECIMAL(28, 2) AS outflow_change,
    outflow_change > 0 AND outflow_change > inflow_change AS outgoings_rising,
    if(outgoings_rising, 'Your outgoings are rising faster than money in; if it would help, '
        || 'try our budgeting tools or talk to someone in our support team.', NULL) AS message
FROM customer_monthly_cashflow this
JOIN customer_monthly_cashflow before
    ON before.customer_id = this.customer_id
    AND make_date(before.calendar_year, before.month_number, 1) + INTERVAL 1 MONTH
        = make_date(this.calendar_year, this.month_number, 1)
