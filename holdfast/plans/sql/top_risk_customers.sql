WITH latest AS (
    SELECT * FROM risk_scores
    WHERE model_name = 'champion' AND customer_id IS NOT NULL AND scored_at IS NOT NULL AND score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, case_id DESC) = 1
)
SELECT customer_id, segment,
       row_number() OVER (PARTITION BY segment ORDER BY score DESC, customer_id) AS risk_rank, score, scored_at
FROM latest
LEFT JOIN customer_profiles USING (customer_id)
QUALIFY risk_rank <= ceil(count(*) OVER (PARTITION BY segment) / 10)
