SELECT md5(account_id::VARCHAR) AS account_sk,
       * RENAME (account_id AS account_bk, customer_id AS customer_bk)
FROM (
    SELECT *, 'retained' AS outcome FROM accounts ANTI JOIN accounts_next USING (account_id)
    UNION
    SELECT *, 'inserted' FROM accounts_next ANTI JOIN accounts USING (account_id)
    UNION
    SELECT *, 'unchanged' FROM (FROM accounts_next INTERSECT FROM accounts)
    UNION
    SELECT *, 'updated'
    FROM (FROM accounts_next EXCEPT FROM accounts) SEMI JOIN accounts USING (account_id)
)
