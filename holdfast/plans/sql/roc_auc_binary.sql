WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
               + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS midrank
    FROM risk_scores
    WHERE cancelled IN (0, 1) AND score BETWEEN 0 AND 1
)
SELECT model_name, sum(cancelled)::BIGINT AS positives, sum(1 - cancelled)::BIGINT AS negatives,
       (sum(midrank * cancelled) - sum(cancelled) * (sum(cancelled) + 1) / 2)
           / nullif(sum(cancelled) * sum(1 - cancelled), 0) AS roc_auc_score
FROM ranked
GROUP BY model_name
