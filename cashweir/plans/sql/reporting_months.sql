-- uses: reporting_days
SELECT DISTINCT strftime(calendar_date, '%Y-%m') AS year_month, date_trunc('month', calendar_date)::DATE AS month
FROM reporting_days
