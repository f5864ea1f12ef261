WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, segment ORDER BY score)
               + (count(*) OVER (PARTITION BY model_name, segment, score) - 1) / 2 AS midrank
    FROM risk_scores LEFT JOIN customer_profiles USING (customer_id)
    WHERE cancelled IN (0, 1) AND score BETWEEN 0 AND 1
)
SELECT model_name, segment, count(*) AS row_count, sum(cancelled)::BIGINT AS positives, avg(score) AS mean_score,
       avg(((score > 0.5) = (cancelled = 1))::INTEGER) AS accuracy_score,
       (sum(midrank * cancelled) - sum(cancelled) * (sum(cancelled) + 1) / 2)
           / nullif(sum(cancelled) * sum(1 - cancelled), 0) AS roc_auc_score
FROM ranked
GROUP BY model_name, segment
