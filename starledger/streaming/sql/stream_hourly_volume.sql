SELECT trade_date + to_hours(hour(trade_timestamp)) AS hour_start, currency,
       count(*) AS trade_count, coalesce(sum(exact_value), 0)::DECIMAL(28, 2) AS gross_value
FROM valued_trades LEFT JOIN unique_securities USING (security_id)
WHERE trade_timestamp IS NOT NULL
GROUP BY hour_start, currency
