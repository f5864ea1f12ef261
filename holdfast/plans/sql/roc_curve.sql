WITH thresholds AS (
    SELECT model_name, score, sum(cancelled) AS p, sum(1 - cancelled) AS n,
           sum(p) OVER flagged AS tp, sum(n) OVER flagged AS fp,
           sum(p) OVER (PARTITION BY model_name) AS positives, sum(n) OVER (PARTITION BY model_name) AS negatives
    FROM risk_scores
    WHERE cancelled IN (0, 1) AND score BETWEEN 0 AND 1
    GROUP BY model_name, score
    WINDOW flagged AS (PARTITION BY model_name ORDER BY score DESC)
), corners AS (
    SELECT * FROM thresholds
    WHERE positives > 0 AND negatives > 0
    WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
         OR lead(p) OVER falling IS DISTINCT FROM p OR lead(n) OVER falling IS DISTINCT FROM n
)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS point_no,
       score AS threshold, fp / negatives AS fpr, tp / positives AS tpr
FROM corners
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM corners
