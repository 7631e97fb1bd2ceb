WITH used AS (
    FROM priced_movements JOIN unique_securities USING (security_id)
    WHERE trade_date <= '2025-12-19'
),
medians AS (
    SELECT security_id, trade_date, list_sort(list(price))[(count(*) + 1) // 2] AS price
    FROM used GROUP BY security_id, trade_date
),
grid AS (
    SELECT security_id, unnest((SELECT list(date_day ORDER BY date_day DESC)[:251] FROM dim_date
                                WHERE NOT is_weekend AND date_day <= '2025-12-19')) AS day
    FROM (SELECT DISTINCT security_id FROM used)
),
scenarios AS (
    SELECT g.security_id, day, coalesce(1 - price / lag(price) OVER by_day, 0) AS fall,
           arg_max(price, day) OVER (PARTITION BY g.security_id) AS last_price
    FROM grid g ASOF LEFT JOIN medians m ON m.security_id = g.security_id AND day >= trade_date
    WINDOW by_day AS (PARTITION BY g.security_id ORDER BY day)
    QUALIFY row_number() OVER by_day > 1
),
holdings AS (
    SELECT account_id, currency, security_id, sum(units) AS held
    FROM used GROUP BY ALL HAVING held > 0
),
losses AS (
    SELECT account_id, currency, day, sum(held * last_price) AS worth,
           sum(held * last_price * fall) AS loss
    FROM holdings JOIN scenarios USING (security_id) GROUP BY ALL
)
SELECT account_id, currency, max(worth) AS market_value, max(loss, 3)[3] AS value_at_risk
FROM losses GROUP BY account_id, currency
