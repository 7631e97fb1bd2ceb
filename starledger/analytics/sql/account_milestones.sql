SELECT a.account_id, opened_date,
       min(trade_date) FILTER (trade_type = 'BUY') AS first_buy_date,
       min(trade_date) FILTER (trade_type = 'SELL') AS first_sell_date,
       max(trade_date) AS last_trade_date,
       (first_buy_date - opened_date)::INTEGER AS days_to_first_buy,
       coalesce(account_status = 'Active'
                AND DATE '2025-12-31' - coalesce(last_trade_date, opened_date) > 365,
                false) AS is_dormant
FROM unique_accounts a
LEFT JOIN calendar_trades t ON t.account_id = a.account_id AND trade_date <= DATE '2025-12-31'
GROUP BY a.account_id, opened_date, account_status
