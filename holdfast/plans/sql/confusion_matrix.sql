WITH usable AS (
    SELECT *, list_position(scores, list_max(scores)) - 1 AS predicted_class
    FROM outcome_scores
    WHERE true_class BETWEEN 0 AND 3 AND len(scores) = 4
      AND len(list_filter(scores, lambda s: s BETWEEN 0 AND 1)) = 4
      AND abs(scores[1] + scores[2] + scores[3] + scores[4] - 1) <= 0.00001
)
SELECT model_name, t::INTEGER AS true_class, p::INTEGER AS predicted_class,
       count(*) FILTER (usable.true_class = t AND usable.predicted_class = p) AS row_count,
       row_count / greatest(count(*) FILTER (usable.true_class = t), 1) AS share
FROM usable, range(4) AS truths (t), range(4) AS predictions (p)
GROUP BY model_name, t, p
