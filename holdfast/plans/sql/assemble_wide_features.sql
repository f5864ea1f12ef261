WITH learned AS (
    SELECT median(tenure_months::DOUBLE) AS tenure_months_fill,
           median(monthly_charge::DOUBLE) AS monthly_charge_fill,
           median(support_calls::DOUBLE) AS support_calls_fill,
           list_sort(list(DISTINCT plan_code::VARCHAR), 'ASC', 'NULLS LAST') AS plan_code_values,
           list_sort(list(DISTINCT market_code::VARCHAR), 'ASC', 'NULLS LAST') AS market_code_values,
           list_sort(list(DISTINCT handset_model::VARCHAR), 'ASC', 'NULLS LAST') AS handset_model_values
    FROM subscriber_snapshots
    WHERE cancelled IN (0, 1)
), vectors AS (
    SELECT request_id,
           list_filter([
               if(tenure_months_fill IS NULL, NULL, coalesce(tenure_months::DOUBLE, tenure_months_fill)),
               if(monthly_charge_fill IS NULL, NULL, coalesce(monthly_charge::DOUBLE, monthly_charge_fill)),
               if(support_calls_fill IS NULL, NULL, coalesce(support_calls::DOUBLE, support_calls_fill))
           ], lambda v: v IS NOT NULL)
           || [(v IS NOT DISTINCT FROM plan_code::VARCHAR)::DOUBLE FOR v IN plan_code_values]
           || [(v IS NOT DISTINCT FROM market_code::VARCHAR)::DOUBLE FOR v IN market_code_values]
           || [(v IS NOT DISTINCT FROM handset_model::VARCHAR)::DOUBLE FOR v IN handset_model_values] AS features
    FROM (SELECT DISTINCT * FROM scoring_requests), learned
)
SELECT request_id, len(features)::INTEGER AS width,
       [(place - 1)::INTEGER FOR v, place IN features IF v <> 0] AS slots,
       [v FOR v IN features IF v <> 0] AS slot_values
FROM vectors
