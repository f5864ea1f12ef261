WITH usage AS (
    SELECT * FROM usage_feed
    WHERE customer_id IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, measured_at ORDER BY loaded_at DESC, usage_id DESC) = 1
)
SELECT snapshot_id, cancelled, tenure_months, contract_type, monthly_charge, total_charges,
       payment_method, support_calls, paperless, legacy_rating, cohort_start,
       segment, credit_score, household_size, amount_due, days_overdue, dunning_stage,
       data_gb, voice_minutes, dropped_calls, network_type, plan_family, coverage_pct, list_price, promo_name
FROM subscriber_snapshots s
LEFT JOIN customer_profiles p ON p.customer_id = s.customer_id
ASOF LEFT JOIN billing_features b ON b.customer_id = s.customer_id AND b.billed_at <= s.observed_at
ASOF LEFT JOIN usage u ON u.customer_id = s.customer_id AND u.measured_at <= s.observed_at
LEFT JOIN plan_markets m ON m.plan_code = s.plan_code AND m.market_code = s.market_code
ASOF LEFT JOIN tariff_history t
    ON t.plan_code = s.plan_code AND t.market_code = s.market_code AND t.valid_from <= s.observed_at
WHERE cancelled IN (0, 1)
