WITH run_starts AS (
    SELECT *, [email, address_line, city, postcode] AS details FROM daily_versions
    QUALIFY details IS DISTINCT FROM
            lag(details) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id AS customer_bk, (row_number() OVER in_order)::INTEGER AS version_no,
       email, address_line, city, postcode, valid_from,
       coalesce((lead(valid_from) OVER in_order)::VARCHAR, '9999-12-31') AS valid_to,
       lead(valid_from) OVER in_order IS NULL AS is_current
FROM run_starts
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from)
