WITH aged AS (
    SELECT customer_id, asset_class,
           CASE WHEN date_of_birth <= trade_date
                THEN year(trade_date) - year(date_of_birth)
                     - (strftime(trade_date, '%m%d') < strftime(date_of_birth, '%m%d'))::INTEGER
           END AS age
    FROM calendar_trades
    JOIN unique_accounts USING (account_id)
    JOIN unique_securities USING (security_id)
    LEFT JOIN customers USING (customer_id)
)
SELECT (age // 10 * 10)::INTEGER AS age_band, asset_class, count(*) AS trade_count,
       count(DISTINCT customer_id) AS customer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY age_band) AS share
FROM aged GROUP BY age_band, asset_class
