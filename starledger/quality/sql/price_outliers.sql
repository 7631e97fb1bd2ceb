SELECT trade_id, security_id, trade_timestamp, price,
       quantile_disc(price, 0.5) OVER (PARTITION BY security_id, last_day(trade_date))
           AS median_price,
       price / median_price AS ratio
FROM stg_trades
WHERE security_id IS NOT NULL AND trade_timestamp IS NOT NULL AND price > 0
QUALIFY price > 2 * median_price OR price < median_price / 2
