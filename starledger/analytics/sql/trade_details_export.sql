SELECT trade_id AS trade_bk, trade_timestamp, trade_type, quantity, gross_amount,
       customer_id AS customer_bk, account_type, ticker, sector, currency,
       year, quarter, day_name, is_weekend
FROM stg_trades
JOIN unique_accounts USING (account_id)
JOIN unique_securities USING (security_id)
JOIN dim_date ON date_day = trade_date
