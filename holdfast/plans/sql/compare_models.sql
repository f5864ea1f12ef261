WITH usable AS (
    SELECT DISTINCT case_id, model_name, cancelled, score, (score > 0.5) = (cancelled = 1) AS correct
    FROM risk_scores
    WHERE split_name = 'test' AND cancelled IN (0, 1) AND score BETWEEN 0 AND 1
), pairs AS (
    SELECT m.model_name, cancelled, m.correct AS model_right, c.correct AS champion_right,
           rank() OVER (PARTITION BY m.model_name ORDER BY m.score)
               + (count(*) OVER (PARTITION BY m.model_name, m.score) - 1) / 2 AS model_rank,
           rank() OVER (PARTITION BY m.model_name ORDER BY c.score)
               + (count(*) OVER (PARTITION BY m.model_name, c.score) - 1) / 2 AS champion_rank
    FROM usable m JOIN usable c USING (case_id, cancelled)
    WHERE m.model_name <> 'champion' AND c.model_name = 'champion'
)
SELECT model_name, count(*) AS shared_cases,
       count(*) FILTER (model_right AND NOT champion_right) AS only_model_right,
       count(*) FILTER (champion_right AND NOT model_right) AS only_champion_right,
       (sum(model_rank * cancelled) - sum(cancelled) * (sum(cancelled) + 1) / 2)
           / nullif(sum(cancelled) * sum(1 - cancelled), 0) AS model_auc,
       (sum(champion_rank * cancelled) - sum(cancelled) * (sum(cancelled) + 1) / 2)
           / nullif(sum(cancelled) * sum(1 - cancelled), 0) AS champion_auc
FROM pairs
GROUP BY model_name
