-- The models and source states that the other cross-check statements select from.
WITH
stg_trades AS (
    SELECT trade_id, account_id, security_id, trade_type, quantity, price,
           quantity * price AS gross_amount,
           make_timestamp(trades.trade_timestamp) AS trade_timestamp,
           make_timestamp(trades.trade_timestamp)::DATE AS trade_date
    FROM trades
),
valued_trades AS (
    SELECT *,
           quantity * price::DECIMAL(26, 2) AS exact_value,
           CASE trade_type WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END * quantity::BIGINT AS units
    FROM stg_trades
),
calendar_trades AS (
    SELECT * FROM valued_trades WHERE trade_date BETWEEN DATE '2020-01-01' AND DATE '2027-12-31'
),
priced_movements AS (
    SELECT * FROM valued_trades
    WHERE account_id IS NOT NULL AND security_id IS NOT NULL AND trade_timestamp IS NOT NULL
      AND trade_type IN ('BUY', 'SELL') AND quantity > 0 AND price > 0
),
unique_accounts AS (SELECT DISTINCT * FROM accounts),
unique_securities AS (SELECT DISTINCT * FROM securities),
daily_versions AS (
    SELECT DISTINCT ON (customer_id, valid_from) * FROM customer_history
    WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
    ORDER BY customer_history_id DESC
),
merged_history AS (
    SELECT * FROM customer_history ANTI JOIN customer_history_delta USING (customer_history_id)
    UNION ALL
    SELECT * FROM customer_history_delta
),
delivered_trades AS (
    SELECT *, NULL::INTEGER AS batch_no FROM trades UNION ALL SELECT * FROM trades_delta
),
current_trades AS (
    SELECT * FROM delivered_trades
    QUALIFY trade_id IS NULL
         OR batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY trade_id)
),
marked_trades AS (
    SELECT *, mark IS NULL OR coalesce(trade_timestamp > mark, false) AS passes
    FROM (
        SELECT *, max(trade_timestamp) OVER (
                      ORDER BY batch_no NULLS FIRST
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS mark
        FROM delivered_trades
    )
),
loaded_trades AS (
    SELECT * EXCLUDE (mark, passes) FROM marked_trades WHERE passes
    QUALIFY trade_id IS NULL
         OR batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY trade_id)
),
dim_account AS (
    SELECT md5(account_id::VARCHAR) AS account_sk,
           * RENAME (account_id AS account_bk, customer_id AS customer_bk)
    FROM accounts
),
dim_security AS (
    SELECT md5(coalesce(security_id::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS security_sk,
           * RENAME (security_id AS security_bk)
    FROM securities
),
dim_customer AS (
    SELECT md5(coalesce(customer_id::VARCHAR, '_dbt_utils_surrogate_key_null_') || '-'
               || coalesce(valid_from::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS customer_sk,
           customer_id AS customer_bk, first_name, last_name, date_of_birth, joined_date,
           h.email, h.address_line, h.city, h.postcode, valid_from,
           coalesce((lead(valid_from) OVER in_order)::VARCHAR, '9999-12-31') AS valid_to,
           lead(valid_from) OVER in_order IS NULL AS is_current
    FROM customer_history h LEFT JOIN customers USING (customer_id)
    WINDOW in_order AS (
        PARTITION BY customer_id ORDER BY valid_from NULLS LAST, customer_history_id)
),
dim_date AS (
    SELECT strftime(d, '%Y%m%d')::INTEGER AS date_sk, d::DATE AS date_day,
           year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
           strftime(d, '%m') AS month_name, day(d)::INTEGER AS day_of_month,
           dayofweek(d)::INTEGER AS day_of_week, dayname(d) AS day_name,
           isodow(d) >= 6 AS is_weekend
    FROM generate_series(DATE '2020-01-01', DATE '2027-12-31', INTERVAL 1 DAY) days(d)
),
fact_trades AS (
    SELECT trade_id AS trade_bk, account_sk, security_sk,
           strftime(trade_date, '%Y%m%d')::INTEGER AS date_sk,
           trade_type, quantity, price, gross_amount, trade_timestamp
    FROM stg_trades
    LEFT JOIN dim_account ON account_bk = account_id
    LEFT JOIN dim_security ON security_bk = security_id
)
