WITH grid AS (
    SELECT unnest(['Equity', 'ETF', 'Fund', 'Bond']) AS asset_class, date_day, day_of_week,
           date_day - DATE '2024-01-01' AS x
    FROM dim_date WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2025-12-19'
),
classified AS (
    SELECT asset_class, trade_date AS date_day, security_id
    FROM stg_trades JOIN unique_securities USING (security_id)
),
counts AS (
    SELECT grid.*, count(security_id) AS actual_count
    FROM grid LEFT JOIN classified USING (asset_class, date_day) GROUP BY ALL
),
lines AS (
    SELECT asset_class, day_of_week,
           regr_slope(actual_count, x) AS slope, regr_intercept(actual_count, x) AS intercept
    FROM counts WHERE date_day <= DATE '2025-11-21' GROUP BY ALL
)
SELECT asset_class, date_day, greatest(intercept + slope * x, 0) AS forecast_count, actual_count
FROM counts JOIN lines USING (asset_class, day_of_week)
WHERE date_day > DATE '2025-11-21'
