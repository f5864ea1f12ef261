WITH candidates AS (
    SELECT snapshot_id, usage_id, loaded_at <= observed_at AS arrived, (measured_at, loaded_at, usage_id) AS recency
    FROM subscriber_snapshots s
    LEFT JOIN usage_feed u ON u.customer_id = s.customer_id AND u.measured_at <= s.observed_at
), chosen AS (
    SELECT snapshot_id,
           arg_max(usage_id, recency) AS final_usage_id,
           arg_max(usage_id, recency) FILTER (arrived) AS known_usage_id
    FROM candidates
    GROUP BY snapshot_id
)
SELECT chosen.*, data_gb, voice_minutes, dropped_calls, network_type,
       final_usage_id IS DISTINCT FROM known_usage_id AS differs
FROM chosen
LEFT JOIN (SELECT DISTINCT * FROM usage_feed) ON usage_id = known_usage_id
