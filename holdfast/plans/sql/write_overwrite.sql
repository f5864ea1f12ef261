SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS file_format,
       count(*) AS row_count,
       count(*) FILTER (contract_type IS NULL) AS null_contracts,
       count(*) FILTER (contract_type = '') AS empty_contracts,
       count(DISTINCT payment_method) AS payment_methods,
       count(*) FILTER (isnan(total_charges)) AS nan_totals,
       coalesce(sum(length(agent_note)), 0)::BIGINT AS note_chars,
       sum(monthly_charge)::DECIMAL(21, 2) AS charge_total,
       max(observed_at) AS last_observed_at
FROM subscriber_snapshots
WHERE cancelled IN (0, 1)
