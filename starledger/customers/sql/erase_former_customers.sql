WITH staying AS (
    SELECT customer_id FROM accounts a
    WHERE account_status IS DISTINCT FROM 'Closed' OR EXISTS (
        FROM stg_trades t
        WHERE t.account_id = a.account_id AND (trade_date IS NULL OR trade_date >= '2025-01-01'))
),
former AS (SELECT customer_id FROM accounts EXCEPT FROM staying)
SELECT *, false AS erased FROM dim_customer ANTI JOIN former ON customer_id = customer_bk
UNION ALL BY NAME
SELECT customer_sk, customer_bk, joined_date, valid_from, valid_to, is_current, true AS erased
FROM dim_customer SEMI JOIN former ON customer_id = customer_bk
