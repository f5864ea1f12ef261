SELECT model_name, count(*) AS row_count, count(*) FILTER (scores[true_class + 1] = 0) AS zero_count,
       avg(-ln(least(greatest(scores[true_class + 1], 1e-15), 1 - 1e-15))) AS log_loss
FROM outcome_scores
WHERE true_class BETWEEN 0 AND 3 AND len(scores) = 4
  AND len(list_filter(scores, lambda s: s BETWEEN 0 AND 1)) = 4
  AND abs(scores[1] + scores[2] + scores[3] + scores[4] - 1) <= 0.00001
GROUP BY model_name
