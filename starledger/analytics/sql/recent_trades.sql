SELECT trade_type, ticker, quantity, price, trade_timestamp
FROM stg_trades JOIN securities USING (security_id)
ORDER BY trade_timestamp DESC NULLS LAST, trade_id DESC NULLS LAST, security_id DESC,
         price DESC NULLS LAST, quantity DESC NULLS LAST, trade_type DESC NULLS LAST
LIMIT 5
