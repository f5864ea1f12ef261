WITH checked AS (
    SELECT model_name, list_position(scores, list_max(scores)) - 1 = true_class AS correct,
           true_class BETWEEN 0 AND 3 AND len(scores) = 4
               AND len(list_filter(scores, lambda s: s BETWEEN 0 AND 1)) = 4
               AND abs(scores[1] + scores[2] + scores[3] + scores[4] - 1) <= 0.00001 AS usable
    FROM outcome_scores
)
SELECT model_name, count(*) FILTER (usable) AS row_count, count(*) FILTER (usable IS NOT TRUE) AS skipped_count,
       count(*) FILTER (usable AND correct) AS correct_count, correct_count / nullif(row_count, 0) AS accuracy_score
FROM checked
GROUP BY model_name
