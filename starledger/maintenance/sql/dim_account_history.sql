WITH extracts AS (
    SELECT extract_date, row_number() OVER by_day AS number, lead(extract_date) OVER by_day AS next
    FROM (SELECT DISTINCT extract_date FROM account_extracts)
    WINDOW by_day AS (ORDER BY extract_date)
),
islands AS (
    SELECT *, number - row_number() OVER (
                  PARTITION BY account_id, customer_id, account_type, account_status, opened_date
                  ORDER BY number) AS island
    FROM (SELECT DISTINCT * FROM account_extracts) JOIN extracts USING (extract_date)
)
SELECT md5(account_id || '-' || min(extract_date)) AS account_version_sk,
       md5(account_id::VARCHAR) AS account_sk, account_id AS account_bk, customer_id AS customer_bk,
       account_type, account_status, opened_date, min(extract_date) AS valid_from,
       max(coalesce(next::VARCHAR, '9999-12-31')) AS valid_to, bool_or(next IS NULL) AS is_current
FROM islands GROUP BY account_id, customer_id, account_type, account_status, opened_date, island
