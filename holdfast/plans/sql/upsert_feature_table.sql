WITH batches (batch_no, starts, ends) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2024-07-01', TIMESTAMP '2024-12-01'),
           (3, TIMESTAMP '2024-12-01', TIMESTAMP 'infinity'), (4, TIMESTAMP '2024-07-01', TIMESTAMP '2024-12-01')
), loads AS (
    SELECT *, customer_id IS NULL OR measured_at IS NULL AS rejected, (loaded_at, usage_id) AS recency
    FROM batches JOIN usage_feed ON loaded_at >= starts AND loaded_at < ends
), offers AS (
    SELECT * FROM loads
    WHERE NOT rejected
    QUALIFY row_number() OVER (PARTITION BY batch_no, customer_id, measured_at ORDER BY recency DESC) = 1
), compared AS (
    SELECT *, max(recency) OVER earlier AS stored,
           coalesce(voice_minutes, 0) - coalesce(arg_max(coalesce(voice_minutes, 0), recency) OVER earlier, 0) AS change
    FROM offers
    WINDOW earlier AS (
        PARTITION BY customer_id, measured_at ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), counted AS (
    SELECT batch_no,
           count(usage_id) FILTER (stored IS NULL) AS inserted,
           count(usage_id) FILTER (recency > stored) AS updated,
           count(usage_id) FILTER (recency <= stored) AS unchanged,
           coalesce(sum(change) FILTER (stored IS NULL OR recency > stored), 0) AS change
    FROM batches LEFT JOIN compared USING (batch_no)
    GROUP BY batch_no
)
SELECT batch_no, inserted, updated, unchanged,
       (SELECT count(*) FROM loads WHERE rejected AND loads.batch_no = counted.batch_no) AS rejected_rows,
       (sum(inserted) OVER (ORDER BY batch_no))::BIGINT AS table_rows,
       (sum(change) OVER (ORDER BY batch_no))::BIGINT AS voice_minutes_total
FROM counted
