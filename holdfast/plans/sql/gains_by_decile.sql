WITH placed AS (
    SELECT *, (10 * (rank() OVER (model ORDER BY score DESC) - 1) // count(*) OVER model + 1)::INTEGER AS decile,
           avg(cancelled) OVER model AS overall_rate, sum(cancelled) OVER model AS all_positives
    FROM risk_scores
    WHERE cancelled IN (0, 1) AND score BETWEEN 0 AND 1
    WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, decile, count(*) AS row_count, sum(cancelled)::BIGINT AS positives,
       min(score) AS min_score, avg(score) AS mean_score, avg(cancelled) AS cancel_rate,
       avg(cancelled) / nullif(overall_rate, 0) AS lift,
       sum(sum(cancelled)) OVER (PARTITION BY model_name ORDER BY decile) / nullif(all_positives, 0) AS captured_share
FROM placed
GROUP BY model_name, decile, overall_rate, all_positives
