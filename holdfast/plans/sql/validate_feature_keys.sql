SELECT customer_id, measured_at,
       CASE WHEN customer_id IS NULL THEN 'null_key'
            WHEN measured_at IS NULL THEN 'null_time'
            WHEN count(DISTINCT usage_id) > 1 THEN 'conflict'
            WHEN count(*) > 1 THEN 'repeat' END AS problem,
       count(*) AS row_count, count(DISTINCT usage_id) AS reading_count
FROM usage_feed
GROUP BY customer_id, measured_at
HAVING problem IS NOT NULL
