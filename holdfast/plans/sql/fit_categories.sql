SELECT feature,
       (row_number() OVER (PARTITION BY feature ORDER BY category NULLS LAST) - 1)::INTEGER AS slot,
       category, count(*) AS row_count
FROM subscriber_snapshots, LATERAL (VALUES
    ('contract_type', contract_type::VARCHAR),
    ('payment_method', payment_method::VARCHAR),
    ('cohort_start', cohort_start::VARCHAR),
    ('handset_model', handset_model::VARCHAR)
) AS features (feature, category)
WHERE cancelled IN (0, 1)
GROUP BY feature, category
