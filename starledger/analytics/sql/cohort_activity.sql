WITH members AS (
    SELECT customer_id, date_trunc('month', joined_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers WHERE joined_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, trade_date)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS active_share
FROM members JOIN accounts USING (customer_id) JOIN calendar_trades USING (account_id)
WHERE trade_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
