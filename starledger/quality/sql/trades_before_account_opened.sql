SELECT trade_bk, trade_timestamp, opened_date
FROM fact_trades JOIN dim_account USING (account_sk)
WHERE opened_date > trade_timestamp::DATE
