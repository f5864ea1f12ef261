WITH sides AS (
    SELECT *, true AS training FROM subscriber_snapshots WHERE cancelled IN (0, 1)
    UNION ALL BY NAME
    SELECT DISTINCT *, false AS training FROM scoring_requests
), cells AS (
    SELECT training, feature, number, category, number IS NULL AND category IS NULL AS missing
    FROM sides, LATERAL (VALUES
        ('tenure_months', tenure_months::DOUBLE, NULL),
        ('monthly_charge', monthly_charge::DOUBLE, NULL),
        ('total_charges', if(isnan(total_charges), NULL, total_charges), NULL),
        ('support_calls', support_calls::DOUBLE, NULL),
        ('paperless', paperless::DOUBLE, NULL),
        ('legacy_rating', if(isnan(legacy_rating), NULL, legacy_rating), NULL),
        ('contract_type', NULL, contract_type::VARCHAR),
        ('payment_method', NULL, payment_method::VARCHAR),
        ('cohort_start', NULL, cohort_start::VARCHAR),
        ('handset_model', NULL, handset_model::VARCHAR)
    ) AS features (feature, number, category)
), checked AS (
    SELECT *, if(number IS NULL,
                 bool_or(training) OVER (PARTITION BY feature, category),
                 number BETWEEN min(number) FILTER (training) OVER (PARTITION BY feature)
                            AND max(number) FILTER (training) OVER (PARTITION BY feature)) AS covered
    FROM cells
)
SELECT feature,
       avg(missing::INTEGER) FILTER (training) AS training_missing_share,
       avg(missing::INTEGER) FILTER (NOT training) AS request_missing_share,
       count(*) FILTER (NOT training AND NOT missing AND covered IS NOT TRUE) AS unseen_count
FROM checked
GROUP BY feature
