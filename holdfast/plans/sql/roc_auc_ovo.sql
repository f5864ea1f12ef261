WITH usable AS (
    SELECT * FROM outcome_scores
    WHERE true_class BETWEEN 0 AND 3 AND len(scores) = 4
      AND len(list_filter(scores, lambda s: s BETWEEN 0 AND 1)) = 4
      AND abs(scores[1] + scores[2] + scores[3] + scores[4] - 1) <= 0.00001
), duels AS (
    SELECT model_name, a, b, (true_class = a)::INTEGER AS is_a, scores[a + 1] AS score
    FROM usable, range(4) AS own (a), range(4) AS rival (b)
    WHERE a <> b AND true_class IN (a, b)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, a, b ORDER BY score)
               + (count(*) OVER (PARTITION BY model_name, a, b, score) - 1) / 2 AS midrank
    FROM duels
), aucs AS (
    SELECT model_name, count(*) AS weight,
           (sum(midrank * is_a) - sum(is_a) * (sum(is_a) + 1) / 2)
               / nullif(sum(is_a) * sum(1 - is_a), 0) AS auc
    FROM ranked
    GROUP BY model_name, a, b
)
SELECT model_name, count(*) AS row_count, count(DISTINCT true_class)::INTEGER AS class_count,
       if(class_count = 4, any_value(mean_auc), NULL) AS roc_auc_score
FROM usable
JOIN (SELECT model_name, sum(weight * auc) / sum(weight) AS mean_auc FROM aucs GROUP BY model_name) USING (model_name)
GROUP BY model_name
