SELECT date_trunc('month', make_timestamp(trade_timestamp))::DATE AS month_start, security_id,
       count(*) AS trade_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * price::DECIMAL(26, 2)), 0)::DECIMAL(28, 2) AS gross_value
FROM current_trades
GROUP BY ALL
