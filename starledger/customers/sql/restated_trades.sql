WITH new_versions AS (
    SELECT DISTINCT ON (customer_id, valid_from) * FROM merged_history
    WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
    ORDER BY customer_history_id DESC
)
SELECT trade_id, trade_date, a.customer_id,
       o.customer_history_id AS old_version_id, o.city AS old_city,
       n.customer_history_id AS new_version_id, n.city AS new_city
FROM stg_trades
JOIN unique_accounts a USING (account_id)
ASOF LEFT JOIN daily_versions o ON o.customer_id = a.customer_id AND trade_date >= o.valid_from
ASOF LEFT JOIN new_versions n ON n.customer_id = a.customer_id AND trade_date >= n.valid_from
WHERE old_version_id IS DISTINCT FROM new_version_id
