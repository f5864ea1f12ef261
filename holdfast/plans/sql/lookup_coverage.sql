WITH found AS (
    SELECT 'billing_features' AS feature_table, observed_at, billed_at AS version
    FROM subscriber_snapshots s
    ASOF LEFT JOIN billing_features b ON b.customer_id = s.customer_id AND b.billed_at <= s.observed_at
    UNION ALL
    SELECT 'usage_feed', observed_at, measured_at
    FROM subscriber_snapshots s
    ASOF LEFT JOIN usage_feed u ON u.customer_id = s.customer_id AND u.measured_at <= s.observed_at
), aged AS (
    SELECT *, (epoch_us(observed_at) - epoch_us(version)) // 3600000000 AS age
    FROM found
    WHERE observed_at IS NOT NULL
)
SELECT feature_table, date_trunc('month', observed_at)::DATE AS month_start,
       count(*) AS snapshot_count, count(age) AS matched_count, count(*) FILTER (age >= 720) AS stale_count,
       avg(age) AS mean_age_hours, max(age) AS max_age_hours
FROM aged
GROUP BY ALL
