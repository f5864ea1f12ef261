WITH usable AS (
    SELECT *, list_position(scores, list_max(scores)) - 1 AS predicted_class
    FROM outcome_scores
    WHERE true_class BETWEEN 0 AND 3 AND len(scores) = 4
      AND len(list_filter(scores, lambda s: s BETWEEN 0 AND 1)) = 4
      AND abs(scores[1] + scores[2] + scores[3] + scores[4] - 1) <= 0.00001
), classes AS (
    SELECT model_name, class::VARCHAR AS class_name,
           count(*) FILTER (true_class = class) AS support, count(*) FILTER (predicted_class = class) AS flagged,
           count(*) FILTER (true_class = class AND predicted_class = class) AS hits,
           hits / greatest(flagged, 1) AS precision_score, hits / greatest(support, 1) AS recall_score,
           2 * hits / greatest(support + flagged, 1) AS f1_score
    FROM usable, range(4) AS all_classes (class)
    GROUP BY model_name, class
)
SELECT * EXCLUDE (flagged, hits) FROM classes
UNION ALL
SELECT model_name, 'weighted', sum(support)::BIGINT, sum(support * precision_score) / sum(support),
       sum(support * recall_score) / sum(support), sum(support * f1_score) / sum(support)
FROM classes
GROUP BY model_name
