SELECT dim_date.*, count(trade_date) AS trade_count,
       min(trade_timestamp) AS first_trade, max(trade_timestamp) AS last_trade
FROM dim_date LEFT JOIN stg_trades ON trade_date = date_day
GROUP BY ALL
