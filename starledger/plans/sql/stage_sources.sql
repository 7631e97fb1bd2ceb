WITH filled AS (
    SELECT 'stg_customers' AS view_name, count(*) AS row_count,
           ['customer_id', 'first_name', 'last_name', 'date_of_birth', 'email', 'address_line',
            'city', 'postcode', 'country', 'joined_date'] AS names,
           count(COLUMNS(*))
    FROM customers
    UNION ALL BY NAME
    SELECT 'stg_customer_history' AS view_name, count(*) AS row_count,
           ['customer_history_id', 'customer_id', 'email', 'address_line', 'city', 'postcode',
            'valid_from'] AS names,
           count(COLUMNS(*))
    FROM customer_history
    UNION ALL BY NAME
    SELECT 'stg_accounts' AS view_name, count(*) AS row_count,
           ['account_id', 'customer_id', 'account_type', 'account_status', 'opened_date'] AS names,
           count(COLUMNS(*))
    FROM accounts
    UNION ALL BY NAME
    SELECT 'stg_securities' AS view_name, count(*) AS row_count,
           ['security_id', 'ticker', 'security_name', 'asset_class', 'sector', 'currency'] AS names,
           count(COLUMNS(*))
    FROM securities
    UNION ALL BY NAME
    SELECT 'stg_trades' AS view_name, count(*) AS row_count,
           ['trade_id', 'account_id', 'security_id', 'trade_type', 'quantity', 'price',
            'gross_amount', 'trade_timestamp', 'trade_date'] AS names,
           count(COLUMNS(*))
    FROM stg_trades
)
SELECT view_name, column_name, list_position(names, column_name)::INTEGER AS column_no,
       row_count, row_count - filled_rows AS null_count
FROM filled UNPIVOT (
    filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (view_name, row_count, names))))
