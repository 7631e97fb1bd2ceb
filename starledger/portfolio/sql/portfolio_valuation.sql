WITH used AS (
    SELECT *, first_value(price) OVER (
                  PARTITION BY security_id ORDER BY trade_timestamp DESC, price DESC) AS last_price
    FROM priced_movements
    JOIN unique_accounts USING (account_id)
    JOIN unique_securities USING (security_id)
),
holdings AS (
    SELECT customer_id, account_id, security_id, currency, asset_class, last_price,
           sum(units)::BIGINT AS held
    FROM used GROUP BY ALL
)
SELECT customer_id, currency, asset_class, count(*) AS holding_count,
       sum(held * last_price::DECIMAL(19, 2))::DECIMAL(28, 2) AS market_value,
       market_value / nullif(sum(market_value) OVER (PARTITION BY customer_id, currency), 0)
           AS weight
FROM holdings
WHERE held > 0 AND customer_id IS NOT NULL
GROUP BY customer_id, currency, asset_class
