SELECT md5(coalesce(customer_id::VARCHAR, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(valid_from::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS customer_sk,
       customer_id AS customer_bk, * EXCLUDE (customer_id),
       coalesce((lead(valid_from) OVER in_order)::VARCHAR, '9999-12-31') AS valid_to,
       lead(valid_from) OVER in_order IS NULL AS is_current
FROM merged_history
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS LAST, customer_history_id)
