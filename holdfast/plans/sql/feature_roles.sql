SELECT feature, role, role_position,
       count(*) FILTER (missing) AS missing_count, count(*) FILTER (NOT missing) AS present_count
FROM subscriber_snapshots, LATERAL (VALUES
    ('tenure_months', 'numeric', 0, tenure_months::DOUBLE IS NULL),
    ('monthly_charge', 'numeric', 1, monthly_charge::DOUBLE IS NULL),
    ('total_charges', 'numeric', 2, if(isnan(total_charges), NULL, total_charges) IS NULL),
    ('support_calls', 'numeric', 3, support_calls::DOUBLE IS NULL),
    ('paperless', 'numeric', 4, paperless::DOUBLE IS NULL),
    ('legacy_rating', 'numeric', 5, if(isnan(legacy_rating), NULL, legacy_rating) IS NULL),
    ('plan_code', 'categorical', 0, plan_code IS NULL),
    ('market_code', 'categorical', 1, market_code IS NULL),
    ('contract_type', 'categorical', 2, contract_type IS NULL),
    ('payment_method', 'categorical', 3, payment_method IS NULL),
    ('cohort_start', 'categorical', 4, cohort_start IS NULL),
    ('handset_model', 'categorical', 5, handset_model IS NULL),
    ('agent_note', 'categorical', 6, agent_note IS NULL)
) AS features (feature, role, role_position, missing)
GROUP BY ALL
