SELECT date_day,
       count(*) FILTER (trade_date = date_day) AS trade_count,
       count(DISTINCT account_id) FILTER (trade_date = date_day) AS active_accounts,
       count(trade_date) AS trades_7d,
       count(DISTINCT account_id) AS active_accounts_7d,
       (sum(trade_count) OVER (PARTITION BY year(date_day) ORDER BY date_day))::BIGINT AS trades_ytd
FROM dim_date LEFT JOIN calendar_trades ON trade_date BETWEEN date_day - 6 AND date_day
GROUP BY date_day
