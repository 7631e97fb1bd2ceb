SELECT day_of_week, hour(trade_timestamp)::INTEGER AS hour_of_day, is_weekend,
       count(*) AS trade_count,
       count(*) FILTER (trade_type = 'BUY') AS buy_count,
       count(*) FILTER (trade_type = 'SELL') AS sell_count,
       count(*) / sum(count(*)) OVER () AS share
FROM stg_trades JOIN dim_date ON date_day = trade_date
GROUP BY day_of_week, hour_of_day, is_weekend
