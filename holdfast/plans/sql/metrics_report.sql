WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, split_name ORDER BY score)
               + (count(*) OVER (PARTITION BY model_name, split_name, score) - 1) / 2 AS midrank
    FROM risk_scores
    WHERE cancelled IN (0, 1) AND score BETWEEN 0 AND 1 AND split_name IN ('training', 'test')
), metrics AS (
    SELECT model_name, split_name, count(*) AS n,
           count(*) FILTER (cancelled = 1 AND score > 0.5) AS tp, count(*) FILTER (cancelled = 1 AND score <= 0.5) AS fn,
           count(*) FILTER (cancelled = 0 AND score > 0.5) AS fp, count(*) FILTER (cancelled = 0 AND score <= 0.5) AS tn,
           (tp + tn) / n AS accuracy_score,
           ((tp + fn) * tp / greatest(tp + fp, 1) + (tn + fp) * tn / greatest(tn + fn, 1)) / n AS precision_score,
           (tp + tn) / n AS recall_score,
           ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1)
               + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)) / n AS f1_score,
           avg(-ln(least(greatest(if(cancelled = 1, score, 1 - score), 1e-15), 1 - 1e-15))) AS log_loss,
           (sum(midrank * cancelled) - sum(cancelled) * (sum(cancelled) + 1) / 2)
               / nullif(sum(cancelled) * sum(1 - cancelled), 0) AS roc_auc_score
    FROM ranked
    GROUP BY model_name, split_name
)
SELECT model_name,
       coalesce(max(n) FILTER (split_name = 'training'), 0) AS training_count,
       coalesce(max(n) FILTER (split_name = 'test'), 0) AS test_count,
       max(accuracy_score) FILTER (split_name = 'training') AS training_accuracy_score,
       max(precision_score) FILTER (split_name = 'training') AS training_precision_score,
       max(recall_score) FILTER (split_name = 'training') AS training_recall_score,
       max(f1_score) FILTER (split_name = 'training') AS training_f1_score,
       max(log_loss) FILTER (split_name = 'training') AS training_log_loss,
       max(roc_auc_score) FILTER (split_name = 'training') AS training_roc_auc_score,
       max(accuracy_score) FILTER (split_name = 'test') AS test_accuracy_score,
       max(precision_score) FILTER (split_name = 'test') AS test_precision_score,
       max(recall_score) FILTER (split_name = 'test') AS test_recall_score,
       max(f1_score) FILTER (split_name = 'test') AS test_f1_score,
       max(log_loss) FILTER (split_name = 'test') AS test_log_loss,
       max(roc_auc_score) FILTER (split_name = 'test') AS test_roc_auc_score
FROM metrics
GROUP BY model_name
