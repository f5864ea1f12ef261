WITH usage AS (
    SELECT * FROM usage_feed
    WHERE customer_id IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, measured_at ORDER BY loaded_at DESC, usage_id DESC) = 1
)
SELECT customer_id, measured_at, usage_id, data_gb, voice_minutes, dropped_calls, network_type
FROM usage
