WITH labels AS (
    SELECT model_name, unnest([0, 1, 2, 3, 4]) AS label_no, unnest(dropped_flags) AS flag, unnest(scores) AS score
    FROM addon_scores
    WHERE len(dropped_flags) = 5 AND len(list_filter(dropped_flags, lambda f: f IN (0, 1))) = 5
      AND len(scores) = 5 AND len(list_filter(scores, lambda s: s BETWEEN 0 AND 1)) = 5
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, label_no ORDER BY score)
               + (count(*) OVER (PARTITION BY model_name, label_no, score) - 1) / 2 AS midrank
    FROM labels
), aucs AS (
    SELECT model_name, label_no, sum(flag)::BIGINT AS positives, sum(1 - flag)::BIGINT AS negatives,
           (sum(midrank * flag) - sum(flag) * (sum(flag) + 1) / 2)
               / nullif(sum(flag) * sum(1 - flag), 0) AS label_auc
    FROM ranked
    GROUP BY model_name, label_no
)
SELECT *, CASE WHEN count(label_auc) OVER model = 5
               THEN sum(label_auc * positives) OVER model / sum(positives) OVER model END AS weighted_auc
FROM aucs
WINDOW model AS (PARTITION BY model_name)
