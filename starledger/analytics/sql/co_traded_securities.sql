WITH purchases AS (
    SELECT account_id, security_id, count(*) OVER (PARTITION BY security_id) AS buyers
    FROM trades
    WHERE trade_type = 'BUY' AND account_id IS NOT NULL AND security_id IS NOT NULL
    GROUP BY account_id, security_id
)
SELECT a.security_id AS security_a, b.security_id AS security_b, count(*) AS shared_accounts,
       a.buyers AS accounts_a, b.buyers AS accounts_b,
       count(*) * (SELECT count(DISTINCT account_id) FROM purchases) / (a.buyers * b.buyers) AS lift
FROM purchases a JOIN purchases b ON a.account_id = b.account_id AND a.security_id < b.security_id
GROUP BY security_a, security_b, accounts_a, accounts_b
HAVING count(*) >= 5
