SELECT *, count(*) AS n_records
FROM (
    SELECT 'dim_account' AS model, 'account_type' AS column_name, account_type AS value_field
    FROM dim_account WHERE account_type NOT IN ('ISA', 'Pension', 'Dealing')
    UNION ALL
    SELECT 'dim_account', 'account_status', account_status
    FROM dim_account WHERE account_status NOT IN ('Active', 'Closed')
    UNION ALL
    SELECT 'fact_trades', 'trade_type', trade_type
    FROM fact_trades WHERE trade_type NOT IN ('BUY', 'SELL')
)
GROUP BY ALL
