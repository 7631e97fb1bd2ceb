SELECT year(trade_date)::INTEGER AS year, city, currency, count(*) AS trade_count,
       count(DISTINCT a.customer_id) AS customer_count,
       coalesce(sum(exact_value), 0)::DECIMAL(28, 2) AS gross_value
FROM calendar_trades
JOIN unique_accounts a USING (account_id)
JOIN unique_securities USING (security_id)
ASOF LEFT JOIN daily_versions v ON v.customer_id = a.customer_id AND trade_date >= valid_from
GROUP BY ALL
