SELECT year, month_name, is_weekend, account_status, currency, count(*) AS trade_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * price::DECIMAL(26, 2)), 0)::DECIMAL(28, 2) AS gross_value
FROM fact_trades
JOIN (SELECT DISTINCT * FROM dim_account) USING (account_sk)
JOIN (SELECT DISTINCT * FROM dim_security) USING (security_sk)
JOIN dim_date USING (date_sk)
GROUP BY ALL
