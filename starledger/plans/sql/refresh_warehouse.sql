WITH incoming AS (
    SELECT trade_id AS trade_bk
    FROM trades_delta
    LEFT JOIN accounts_next USING (account_id)
    LEFT JOIN securities_next USING (security_id)
    WHERE trade_timestamp > (SELECT max(trade_timestamp) FROM trades)
       OR (SELECT max(trade_timestamp) FROM trades) IS NULL
),
mart_rows(model, run, id) AS (
    SELECT 'dim_account', 1, account_id FROM accounts
    UNION ALL SELECT 'dim_account', 2, account_id FROM accounts_next
    UNION ALL SELECT 'dim_security', 1, security_id FROM securities
    UNION ALL SELECT 'dim_security', 2, security_id FROM securities_next
    UNION ALL SELECT 'dim_customer', 1, customer_id FROM customer_history
    UNION ALL SELECT 'dim_customer', 2, customer_id FROM merged_history
    UNION ALL SELECT 'dim_date', unnest([1, 2]), date_sk FROM dim_date
    UNION ALL SELECT 'fact_trades', 1, trade_bk FROM fact_trades
    UNION ALL SELECT 'fact_trades', 2, trade_bk FROM fact_trades ANTI JOIN incoming USING (trade_bk)
    UNION ALL SELECT 'fact_trades', 2, trade_bk FROM incoming
    UNION ALL SELECT unnest(['dim_account', 'dim_security', 'dim_customer', 'fact_trades']), 0, NULL
),
per_id AS (
    SELECT model, id, count(*) FILTER (run = 1) AS earlier, count(*) FILTER (run = 2) AS later
    FROM mart_rows GROUP BY ALL
)
SELECT model, sum(earlier)::BIGINT AS rows_before, sum(later)::BIGINT AS rows_after,
       count(id) FILTER (earlier = 0) AS keys_added, count(id) FILTER (later = 0) AS keys_removed
FROM per_id GROUP BY model
