WITH bills AS (
    SELECT * FROM billing_features
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY billed_at DESC) = 1
), usage AS (
    SELECT * FROM usage_feed
    WHERE customer_id IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY measured_at DESC, loaded_at DESC, usage_id DESC) = 1
)
SELECT customer_id, segment, credit_score, household_size, billed_at, amount_due, days_overdue, dunning_stage,
       measured_at, data_gb, voice_minutes, dropped_calls, network_type
FROM customer_profiles
FULL JOIN bills USING (customer_id)
FULL JOIN usage USING (customer_id)
