SELECT model_name, scored_at::DATE AS score_date,
       count(*) FILTER (cancelled = 1 AND score > 0.5) AS true_positives,
       count(*) FILTER (cancelled = 0 AND score > 0.5) AS false_positives,
       count(*) FILTER (cancelled = 1 AND score <= 0.5) AS false_negatives,
       count(*) FILTER (cancelled = 0 AND score <= 0.5) AS true_negatives,
       (true_positives + true_negatives) / count(*) AS accuracy_score,
       avg(-ln(least(greatest(if(cancelled = 1, score, 1 - score), 1e-15), 1 - 1e-15))) AS log_loss
FROM risk_scores
WHERE scored_at IS NOT NULL AND cancelled IN (0, 1) AND score BETWEEN 0 AND 1
GROUP BY model_name, score_date
