SELECT * FROM stg_trades
