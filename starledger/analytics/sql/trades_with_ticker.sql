SELECT t.* EXCLUDE (gross_amount, trade_date), ticker
FROM stg_trades t JOIN securities USING (security_id)
