SELECT date_trunc('month', trade_date)::DATE AS month_start, currency,
       (row_number() OVER (
           PARTITION BY month_start, currency ORDER BY sum(exact_value) DESC, security_id
       ))::INTEGER AS place,
       security_id, ticker, count(*) AS trade_count,
       sum(exact_value)::DECIMAL(28, 2) AS gross_value
FROM calendar_trades JOIN unique_securities USING (security_id)
WHERE quantity > 0 AND price > 0
GROUP BY month_start, currency, security_id, ticker
QUALIFY place <= 10
