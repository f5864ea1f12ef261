WITH classes AS (
    SELECT outcome, count(*) AS size, sum(count(*)) OVER () AS total
    FROM subscriber_snapshots
    WHERE outcome IN ('disconnected', 'downgraded', 'ported_out', 'stayed')
    GROUP BY outcome
), plans AS (
    SELECT *, '0.25' AS test_size, total - (total + 3) // 4 AS training FROM classes
    UNION ALL
    SELECT *, '100', total - 100 FROM classes
), quotas AS (
    SELECT *, size * training // total + (
               row_number() OVER (PARTITION BY test_size ORDER BY size * training % total DESC, outcome)
               <= training - sum(size * training // total) OVER (PARTITION BY test_size)
           )::INTEGER AS quota
    FROM plans
)
SELECT test_size, outcome, quota::BIGINT AS train_count, (size - quota)::BIGINT AS test_count
FROM quotas
