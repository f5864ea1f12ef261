SELECT topic, partition_no,
       lag(record_offset) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) + 1 AS first_missing,
       record_offset - 1 AS last_missing, record_offset - first_missing AS missing_count, record_ts AS resumed_at
FROM topic_records
WHERE topic IN ('score-requests', 'usage-updates')
QUALIFY missing_count > 0
