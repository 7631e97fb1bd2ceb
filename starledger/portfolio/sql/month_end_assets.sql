WITH month_ends AS (
    SELECT DISTINCT last_day(date_day) AS month_end FROM dim_date WHERE year BETWEEN 2021 AND 2025
),
so_far AS (
    SELECT month_end, account_type, currency, security_id, units, price, trade_timestamp
    FROM priced_movements
    JOIN unique_accounts USING (account_id)
    JOIN unique_securities USING (security_id)
    JOIN month_ends ON trade_date <= month_end
),
prices AS (
    SELECT month_end, security_id, arg_max(price, (trade_timestamp, price)) AS last_price
    FROM so_far GROUP BY ALL
),
holdings AS (
    SELECT month_end, account_type, currency, security_id, sum(units)::BIGINT AS held
    FROM so_far GROUP BY ALL
)
SELECT month_end, account_type, currency, count(*) FILTER (held <> 0) AS security_count,
       sum(held * last_price::DECIMAL(19, 2))::DECIMAL(28, 2) AS market_value
FROM holdings JOIN prices USING (month_end, security_id)
GROUP BY month_end, account_type, currency
