WITH usage AS (
    SELECT * FROM usage_feed
    WHERE customer_id IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, measured_at ORDER BY loaded_at DESC, usage_id DESC) = 1
), joined AS (
    SELECT *, coalesce(observed_at < TIMESTAMP '2024-10-01', false) AS is_training
    FROM subscriber_snapshots s
    LEFT JOIN customer_profiles p ON p.customer_id = s.customer_id
    ASOF LEFT JOIN billing_features b ON b.customer_id = s.customer_id AND b.billed_at <= s.observed_at
    ASOF LEFT JOIN usage u ON u.customer_id = s.customer_id AND u.measured_at <= s.observed_at
    WHERE cancelled IN (0, 1)
), learned AS (
    SELECT median(tenure_months::DOUBLE) AS tenure_months_fill,
           median(monthly_charge::DOUBLE) AS monthly_charge_fill,
           median(credit_score::DOUBLE) AS credit_score_fill,
           median(household_size::DOUBLE) AS household_size_fill,
           median(amount_due::DOUBLE) AS amount_due_fill,
           median(days_overdue::DOUBLE) AS days_overdue_fill,
           median(if(isnan(data_gb), NULL, data_gb)) AS data_gb_fill,
           median(voice_minutes::DOUBLE) AS voice_minutes_fill,
           median(dropped_calls::DOUBLE) AS dropped_calls_fill,
           list_sort(list(DISTINCT contract_type::VARCHAR), 'ASC', 'NULLS LAST') AS contract_type_values,
           list_sort(list(DISTINCT segment::VARCHAR), 'ASC', 'NULLS LAST') AS segment_values,
           list_sort(list(DISTINCT dunning_stage::VARCHAR), 'ASC', 'NULLS LAST') AS dunning_stage_values,
           list_sort(list(DISTINCT network_type::VARCHAR), 'ASC', 'NULLS LAST') AS network_type_values
    FROM joined
    WHERE is_training
)
SELECT snapshot_id, cancelled, is_training,
       list_filter([
           if(tenure_months_fill IS NULL, NULL, coalesce(tenure_months::DOUBLE, tenure_months_fill)),
           if(monthly_charge_fill IS NULL, NULL, coalesce(monthly_charge::DOUBLE, monthly_charge_fill)),
           if(credit_score_fill IS NULL, NULL, coalesce(credit_score::DOUBLE, credit_score_fill)),
           if(household_size_fill IS NULL, NULL, coalesce(household_size::DOUBLE, household_size_fill)),
           if(amount_due_fill IS NULL, NULL, coalesce(amount_due::DOUBLE, amount_due_fill)),
           if(days_overdue_fill IS NULL, NULL, coalesce(days_overdue::DOUBLE, days_overdue_fill)),
           if(data_gb_fill IS NULL, NULL, coalesce(if(isnan(data_gb), NULL, data_gb), data_gb_fill)),
           if(voice_minutes_fill IS NULL, NULL, coalesce(voice_minutes::DOUBLE, voice_minutes_fill)),
           if(dropped_calls_fill IS NULL, NULL, coalesce(dropped_calls::DOUBLE, dropped_calls_fill))
       ], lambda v: v IS NOT NULL)
       || [(v IS NOT DISTINCT FROM contract_type::VARCHAR)::DOUBLE FOR v IN contract_type_values]
       || [(v IS NOT DISTINCT FROM segment::VARCHAR)::DOUBLE FOR v IN segment_values]
       || [(v IS NOT DISTINCT FROM dunning_stage::VARCHAR)::DOUBLE FOR v IN dunning_stage_values]
       || [(v IS NOT DISTINCT FROM network_type::VARCHAR)::DOUBLE FOR v IN network_type_values] AS features
FROM joined, learned
