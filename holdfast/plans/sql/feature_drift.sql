WITH usage AS (
    SELECT * FROM usage_feed
    WHERE customer_id IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, measured_at ORDER BY loaded_at DESC, usage_id DESC) = 1
), sides AS (
    SELECT *, observed_at AS asked_at, false AS is_new FROM subscriber_snapshots WHERE cancelled IN (0, 1)
    UNION ALL BY NAME
    SELECT DISTINCT *, requested_at AS asked_at, true AS is_new FROM scoring_requests
), inputs AS (
    SELECT * FROM sides AS s
    LEFT JOIN customer_profiles AS p ON s.customer_id = p.customer_id
    ASOF LEFT JOIN billing_features AS b ON s.customer_id = b.customer_id AND s.asked_at >= b.billed_at
    ASOF LEFT JOIN usage AS u ON s.customer_id = u.customer_id AND s.asked_at >= u.measured_at
), numbers AS (
    SELECT is_new, feature, if(isnan(number), NULL, number) AS number
    FROM (
        SELECT is_new, COLUMNS([
            'tenure_months', 'monthly_charge', 'total_charges', 'support_calls', 'paperless', 'legacy_rating',
            'credit_score', 'household_size', 'amount_due', 'days_overdue', 'data_gb', 'voice_minutes', 'dropped_calls'
        ])::DOUBLE FROM inputs
    ) UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (is_new))))
), texts AS (
    SELECT is_new, feature, bin
    FROM (
        SELECT is_new, COLUMNS([
            'contract_type', 'payment_method', 'cohort_start', 'segment', 'dunning_stage', 'network_type'
        ])::VARCHAR FROM inputs
    ) UNPIVOT INCLUDE NULLS (bin FOR feature IN (COLUMNS(* EXCLUDE (is_new))))
), edges AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(number ORDER BY number) AS sorted FROM numbers WHERE NOT is_new AND number IS NOT NULL GROUP BY ALL)
), binned AS (
    SELECT is_new, feature,
        if(number IS NULL, NULL, coalesce(len([edge FOR edge IN edges IF edge < number]), 0))::VARCHAR AS bin
    FROM numbers LEFT JOIN edges USING (feature)
    UNION ALL
    SELECT * FROM texts
), shares AS (
    SELECT feature,
        greatest(count_if(NOT is_new) / sum(count_if(NOT is_new)) OVER (PARTITION BY feature), 0.0001) AS p,
        greatest(count_if(is_new) / sum(count_if(is_new)) OVER (PARTITION BY feature), 0.0001) AS q
    FROM binned GROUP BY feature, bin
)
SELECT feature, count(*) AS bin_count, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY feature
