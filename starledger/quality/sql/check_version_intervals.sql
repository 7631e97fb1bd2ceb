SELECT customer_bk, count(*) AS versions,
       count(*) FILTER (valid_from IS NULL) AS undated_versions,
       count(*) FILTER (NOT is_current AND valid_from::VARCHAR = valid_to) AS empty_versions,
       count(*) FILTER (is_current) AS current_versions,
       greatest(coalesce(min(valid_from) - min(joined_date), 0), 0)::INTEGER AS uncovered_days
FROM dim_customer
WHERE customer_bk IS NOT NULL
GROUP BY customer_bk
HAVING undated_versions > 0 OR empty_versions > 0 OR uncovered_days > 0
