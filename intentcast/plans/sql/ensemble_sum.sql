-- The 1000 highest summed scores, reduced to each user's best.
WITH scores AS (
    SELECT
        train_cutoff, user_id, sku_id, max(prob) AS prob
    FROM model_scores
    WHERE train_cutoff BETWEEN DATE '2016-03-29' AND DATE '2016-04-04'
    GROUP BY train_cutoff, user_id, sku_id
), blend AS (
    SELECT
        user_id, sku_id, round(sum(prob), 6) AS sum_prob,
        row_number() OVER (ORDER BY round(sum(prob), 6) DESC, user_id, sku_id) AS place
    FROM scores
    GROUP BY user_id, sku_id
    HAVING count(*) = 7
)
SELECT user_id, sku_id, sum_prob
FROM blend
WHERE place <= 1000
QUALIFY sum_prob = max(sum_prob) OVER (PARTITION BY user_id)
