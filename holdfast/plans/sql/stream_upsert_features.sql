WITH documents AS (
    SELECT topic, partition_no, record_offset, record_ts, try_cast(try(decode(record_value)) AS JSON) AS doc
    FROM topic_records
), readings AS (
    SELECT partition_no, record_offset, record_ts,
           try_cast(doc ->> 'customer_id' AS BIGINT) AS customer_id,
           try_cast(doc ->> 'measured_at' AS TIMESTAMP) AS measured_at,
           try_cast(doc ->> 'data_gb' AS DOUBLE) AS data_gb,
           try_cast(doc ->> 'voice_minutes' AS INTEGER) AS voice_minutes,
           try_cast(doc ->> 'dropped_calls' AS INTEGER) AS dropped_calls,
           doc ->> 'network_type' AS network_type
    FROM documents
    WHERE topic = 'usage-updates'
      AND customer_id IS NOT NULL
      AND measured_at IS NOT NULL
      AND (data_gb IS NULL) = ((doc ->> 'data_gb') IS NULL)
      AND (voice_minutes IS NULL) = ((doc ->> 'voice_minutes') IS NULL)
      AND (dropped_calls IS NULL) = ((doc ->> 'dropped_calls') IS NULL)
)
SELECT customer_id, measured_at, record_ts, data_gb, voice_minutes, dropped_calls, network_type
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY customer_id, measured_at ORDER BY record_ts DESC, partition_no DESC, record_offset DESC
) = 1
