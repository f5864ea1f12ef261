WITH thresholds AS (
    SELECT model_name, score, sum(cancelled) AS p, sum(1 - cancelled) AS n,
           sum(p) OVER flagged AS tp, sum(n) OVER flagged AS fp,
           sum(p) OVER (PARTITION BY model_name) AS positives, sum(n) OVER (PARTITION BY model_name) AS negatives
    FROM risk_scores
    WHERE cancelled IN (0, 1) AND score BETWEEN 0 AND 1 AND split_name = 'training'
    GROUP BY model_name, score
    WINDOW flagged AS (PARTITION BY model_name ORDER BY score DESC)
), best AS (
    SELECT model_name, score AS threshold, 2 * tp / (tp + fp + positives) AS training_f1
    FROM thresholds
    WHERE positives > 0
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY training_f1 DESC, score DESC) = 1
), tested AS (
    SELECT best.*, count(*) FILTER (score >= threshold) AS flagged, count(*) FILTER (cancelled = 1) AS positives,
           count(*) FILTER (score >= threshold AND cancelled = 1) AS hits
    FROM best
    LEFT JOIN risk_scores r
        ON r.model_name = best.model_name AND split_name = 'test' AND cancelled IN (0, 1) AND score BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT model_name, threshold, training_f1, flagged AS test_flagged, hits / greatest(flagged, 1) AS test_precision,
       hits / greatest(positives, 1) AS test_recall, 2 * hits / greatest(flagged + positives, 1) AS test_f1
FROM tested
