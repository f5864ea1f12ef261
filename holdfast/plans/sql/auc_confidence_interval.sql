WITH placed AS (
    SELECT model_name, cancelled,
           (rank() OVER (PARTITION BY model_name ORDER BY score)
               + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2
               - rank() OVER (PARTITION BY model_name, cancelled ORDER BY score)
               - (count(*) OVER (PARTITION BY model_name, cancelled, score) - 1) / 2)
           / nullif(count(*) OVER (PARTITION BY model_name) - count(*) OVER (PARTITION BY model_name, cancelled), 0)
           AS outranked
    FROM risk_scores
    WHERE cancelled IN (0, 1) AND score BETWEEN 0 AND 1
)
SELECT model_name, sum(cancelled)::BIGINT AS positives, sum(1 - cancelled)::BIGINT AS negatives,
       avg(outranked) FILTER (cancelled = 1) AS roc_auc_score,
       sqrt(var_samp(outranked) FILTER (cancelled = 1) / positives
           + var_samp(outranked) FILTER (cancelled = 0) / negatives) AS std_error,
       greatest(0, roc_auc_score - 1.96 * std_error) AS auc_low,
       least(1, roc_auc_score + 1.96 * std_error) AS auc_high
FROM placed
GROUP BY model_name
HAVING least(positives, negatives) >= 30
