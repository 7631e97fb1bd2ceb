WITH listings AS (
    SELECT account_id, extract_date, {'type': account_type, 'owner': customer_id} AS state
    FROM account_extracts
),
states AS (
    SELECT account_id, trade_date, arg_max(state, extract_date) AS present,
           coalesce(arg_max(state, extract_date) FILTER (extract_date <= trade_date),
                    arg_min(state, extract_date)) AS past
    FROM (SELECT DISTINCT account_id, trade_date FROM stg_trades) JOIN listings USING (account_id)
    GROUP BY account_id, trade_date
)
SELECT year(trade_date)::INTEGER AS year, currency, past.type AS type_then,
       present.type AS type_now, past.owner IS DISTINCT FROM present.owner AS owner_changed,
       count(*) AS trade_count, count(DISTINCT account_id) AS account_count,
       coalesce(sum(exact_value), 0)::DECIMAL(28, 2) AS gross_value
FROM valued_trades
JOIN states USING (account_id, trade_date)
JOIN unique_securities USING (security_id)
GROUP BY ALL
