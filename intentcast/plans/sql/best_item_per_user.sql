-- Each model's top 1500 pairs, reduced to each user's best.
WITH scores AS (
    SELECT
        train_cutoff, user_id, sku_id, max(prob) AS prob,
        row_number() OVER (PARTITION BY train_cutoff ORDER BY max(prob) DESC, user_id, sku_id)
            AS place
    FROM model_scores
    GROUP BY train_cutoff, user_id, sku_id
)
SELECT train_cutoff, user_id, sku_id, prob
FROM scores
WHERE place <= 1500
QUALIFY prob = max(prob) OVER (PARTITION BY train_cutoff, user_id)
