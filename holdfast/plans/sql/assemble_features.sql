WITH learned AS (
    SELECT median(tenure_months::DOUBLE) AS tenure_months_fill,
           median(monthly_charge::DOUBLE) AS monthly_charge_fill,
           median(if(isnan(total_charges), NULL, total_charges)) AS total_charges_fill,
           median(support_calls::DOUBLE) AS support_calls_fill,
           median(paperless::DOUBLE) AS paperless_fill,
           median(if(isnan(legacy_rating), NULL, legacy_rating)) AS legacy_rating_fill,
           list_sort(list(DISTINCT contract_type::VARCHAR), 'ASC', 'NULLS LAST') AS contract_type_values,
           list_sort(list(DISTINCT payment_method::VARCHAR), 'ASC', 'NULLS LAST') AS payment_method_values,
           list_sort(list(DISTINCT cohort_start::VARCHAR), 'ASC', 'NULLS LAST') AS cohort_start_values
    FROM subscriber_snapshots
    WHERE cancelled IN (0, 1)
)
SELECT request_id,
       list_filter([
           if(tenure_months_fill IS NULL, NULL, coalesce(tenure_months::DOUBLE, tenure_months_fill)),
           if(monthly_charge_fill IS NULL, NULL, coalesce(monthly_charge::DOUBLE, monthly_charge_fill)),
           if(total_charges_fill IS NULL, NULL, coalesce(if(isnan(total_charges), NULL, total_charges), total_charges_fill)),
           if(support_calls_fill IS NULL, NULL, coalesce(support_calls::DOUBLE, support_calls_fill)),
           if(paperless_fill IS NULL, NULL, coalesce(paperless::DOUBLE, paperless_fill)),
           if(legacy_rating_fill IS NULL, NULL, coalesce(if(isnan(legacy_rating), NULL, legacy_rating), legacy_rating_fill))
       ], lambda v: v IS NOT NULL)
       || [(v IS NOT DISTINCT FROM contract_type::VARCHAR)::DOUBLE FOR v IN contract_type_values]
       || [(v IS NOT DISTINCT FROM payment_method::VARCHAR)::DOUBLE FOR v IN payment_method_values]
       || [(v IS NOT DISTINCT FROM cohort_start::VARCHAR)::DOUBLE FOR v IN cohort_start_values] AS features
FROM (SELECT DISTINCT * FROM scoring_requests), learned
