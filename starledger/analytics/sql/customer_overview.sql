SELECT c.customer_id, joined_date,
       (SELECT count(DISTINCT customer_history_id) FROM customer_history h
        WHERE h.customer_id = c.customer_id) AS version_count,
       count(DISTINCT account_id) AS account_count,
       count(DISTINCT account_id) FILTER (account_status = 'Active') AS active_accounts,
       count(t.account_id) AS trade_count, count(DISTINCT security_id) AS security_count,
       min(trade_timestamp) AS first_trade, max(trade_timestamp) AS last_trade
FROM customers c
LEFT JOIN unique_accounts USING (customer_id)
LEFT JOIN stg_trades t USING (account_id)
GROUP BY c.customer_id, joined_date
