WITH month_ends AS (
    SELECT DISTINCT last_day(date_day) AS month_end FROM dim_date
    WHERE date_day BETWEEN DATE '2020-12-01' AND DATE '2025-12-31'
),
residents AS (
    SELECT DISTINCT ON (month_end, customer_id) month_end, customer_id, city
    FROM month_ends JOIN daily_versions ON valid_from <= month_end
    ORDER BY valid_from DESC
),
compared AS (
    SELECT *, lag([city]) OVER (PARTITION BY customer_id ORDER BY month_end) AS previous
    FROM residents
)
SELECT month_end, city, count(*) AS customer_count,
       count(*) FILTER (previous IS DISTINCT FROM [city]) AS arrivals
FROM compared
WHERE month_end >= DATE '2021-01-31'
GROUP BY month_end, city
