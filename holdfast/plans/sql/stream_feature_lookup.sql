WITH documents AS (
    SELECT topic, partition_no, record_offset, record_ts, try_cast(try(decode(record_value)) AS JSON) AS doc
    FROM topic_records
), requests AS (
    SELECT partition_no, record_offset, record_ts,
           try_cast(doc ->> 'request_id' AS BIGINT) AS request_id,
           try_cast(doc ->> 'customer_id' AS BIGINT) AS customer_id,
           try_cast(doc ->> 'requested_at' AS TIMESTAMP) AS requested_at,
           doc ->> 'plan_code' AS plan_code,
           doc ->> 'market_code' AS market_code,
           try_cast(doc ->> 'tenure_months' AS INTEGER) AS tenure_months,
           doc ->> 'contract_type' AS contract_type,
           try_cast(doc ->> 'monthly_charge' AS DECIMAL(11, 2)) AS monthly_charge,
           try_cast(doc ->> 'total_charges' AS DOUBLE) AS total_charges,
           doc ->> 'payment_method' AS payment_method,
           try_cast(doc ->> 'support_calls' AS SMALLINT) AS support_calls,
           try_cast(doc ->> 'paperless' AS BOOLEAN) AS paperless,
           try_cast(doc ->> 'legacy_rating' AS DOUBLE) AS legacy_rating,
           try_cast(doc ->> 'cohort_start' AS DATE) AS cohort_start
    FROM documents
    WHERE topic = 'score-requests'
      AND request_id IS NOT NULL
      AND (customer_id IS NULL) = ((doc ->> 'customer_id') IS NULL)
      AND (requested_at IS NULL) = ((doc ->> 'requested_at') IS NULL)
      AND (tenure_months IS NULL) = ((doc ->> 'tenure_months') IS NULL)
      AND (monthly_charge IS NULL) = ((doc ->> 'monthly_charge') IS NULL)
      AND (total_charges IS NULL) = ((doc ->> 'total_charges') IS NULL)
      AND (support_calls IS NULL) = ((doc ->> 'support_calls') IS NULL)
      AND (paperless IS NULL) = ((doc ->> 'paperless') IS NULL)
      AND (legacy_rating IS NULL) = ((doc ->> 'legacy_rating') IS NULL)
      AND (cohort_start IS NULL) = ((doc ->> 'cohort_start') IS NULL)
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
SELECT q.partition_no, q.record_offset, request_id, measured_at, data_gb, voice_minutes, dropped_calls, network_type
FROM requests q
LEFT JOIN readings r ON r.customer_id = q.customer_id AND r.measured_at <= q.requested_at AND r.record_ts <= q.record_ts
QUALIFY row_number() OVER (
    PARTITION BY q.partition_no, q.record_offset
    ORDER BY r.measured_at DESC, r.record_ts DESC, r.partition_no DESC, r.record_offset DESC
) = 1
