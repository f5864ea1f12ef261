SELECT feature, count(value) AS value_count, median(value) AS median
FROM subscriber_snapshots, LATERAL (VALUES
    ('tenure_months', tenure_months::DOUBLE),
    ('monthly_charge', monthly_charge::DOUBLE),
    ('total_charges', if(isnan(total_charges), NULL, total_charges)),
    ('support_calls', support_calls::DOUBLE),
    ('paperless', paperless::DOUBLE),
    ('legacy_rating', if(isnan(legacy_rating), NULL, legacy_rating))
) AS features (feature, value)
WHERE cancelled IN (0, 1)
GROUP BY feature
