WITH learned AS (
    SELECT list_sort(list(DISTINCT contract_type::VARCHAR), 'ASC', 'NULLS LAST') AS contract_type_values,
           list_sort(list(DISTINCT payment_method::VARCHAR), 'ASC', 'NULLS LAST') AS payment_method_values,
           list_sort(list(DISTINCT cohort_start::VARCHAR), 'ASC', 'NULLS LAST') AS cohort_start_values
    FROM subscriber_snapshots
    WHERE cancelled IN (0, 1)
)
SELECT request_id,
       [(v IS NOT DISTINCT FROM contract_type::VARCHAR)::INTEGER FOR v IN contract_type_values] AS contract_type_slots,
       [(v IS NOT DISTINCT FROM payment_method::VARCHAR)::INTEGER FOR v IN payment_method_values] AS payment_method_slots,
       [(v IS NOT DISTINCT FROM cohort_start::VARCHAR)::INTEGER FOR v IN cohort_start_values] AS cohort_start_slots
FROM (SELECT DISTINCT * FROM scoring_requests), learned
