WITH bars AS (
    SELECT security_id, trade_date,
           list(price ORDER BY trade_timestamp, trade_id NULLS LAST, price) AS prices,
           sum(quantity)::BIGINT AS volume, sum(gross_amount) AS turnover
    FROM stg_trades
    WHERE security_id IS NOT NULL AND trade_date IS NOT NULL AND quantity > 0 AND price > 0
    GROUP BY security_id, trade_date
)
SELECT security_id, trade_date, prices[1] AS open_price, list_max(prices) AS high_price,
       list_min(prices) AS low_price, prices[-1] AS close_price, len(prices) AS trade_count,
       volume, turnover / volume AS weighted_price
FROM bars
