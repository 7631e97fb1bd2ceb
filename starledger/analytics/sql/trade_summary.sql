SELECT year(trade_date)::INTEGER AS year, quarter(trade_date)::INTEGER AS quarter,
       account_type, asset_class, currency, count(*) AS trade_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(exact_value), 0)::DECIMAL(28, 2) AS gross_value
FROM calendar_trades
JOIN unique_accounts USING (account_id)
JOIN unique_securities USING (security_id)
GROUP BY ALL
