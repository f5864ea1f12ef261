WITH thresholds AS (
    SELECT model_name, score, sum(cancelled) AS p, sum(1 - cancelled) AS n,
           sum(p) OVER flagged AS tp, sum(n) OVER flagged AS fp,
           sum(p) OVER (PARTITION BY model_name) AS positives, sum(n) OVER (PARTITION BY model_name) AS negatives
    FROM risk_scores
    WHERE cancelled IN (0, 1) AND score BETWEEN 0 AND 1
    GROUP BY model_name, score
    WINDOW flagged AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS point_no,
       score AS threshold, tp / (tp + fp) AS precision_score, tp / positives AS recall_score
FROM thresholds
WHERE tp - p < positives
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 1, 0 FROM thresholds WHERE positives > 0
