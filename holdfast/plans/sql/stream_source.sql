SELECT topic, partition_no, record_offset, record_ts, hex(record_key) AS key_hex,
       octet_length(record_value)::INTEGER AS value_bytes, len(headers)::INTEGER AS header_count,
       hex(list_filter(headers, lambda h: h.header_key = 'origin')[-1].header_value) AS origin_hex
FROM topic_records
WHERE topic IN ('score-requests', 'usage-updates')
