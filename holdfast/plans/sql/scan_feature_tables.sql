SELECT 'customer_profiles' AS table_name, 'customer_id' AS primary_keys, NULL::VARCHAR AS timestamp_key,
       'segment,credit_score,household_size' AS feature_columns,
       count(*) AS row_count, count(DISTINCT customer_id) AS entity_count,
       NULL::TIMESTAMP AS first_version, NULL::TIMESTAMP AS last_version
FROM customer_profiles
UNION ALL
SELECT 'plan_markets', 'plan_code,market_code', NULL, 'plan_family,coverage_pct',
       count(*), count(DISTINCT (plan_code, market_code)), NULL, NULL
FROM plan_markets
UNION ALL
SELECT 'tariff_history', 'plan_code,market_code', 'valid_from', 'list_price,promo_name',
       count(*), count(DISTINCT (plan_code, market_code)), min(valid_from), max(valid_from)
FROM tariff_history
UNION ALL
SELECT 'billing_features', 'customer_id', 'billed_at', 'amount_due,days_overdue,dunning_stage',
       count(*), count(DISTINCT customer_id), min(billed_at), max(billed_at)
FROM billing_features
