SELECT * FROM fact_trades
