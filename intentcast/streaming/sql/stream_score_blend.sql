-- Each pair's summed score, complete or not.
WITH scores AS (
    SELECT
        train_cutoff, user_id, sku_id, max(prob) AS prob
    FROM model_scores
    WHERE train_cutoff BETWEEN DATE '2016-03-29' AND DATE '2016-04-04'
    GROUP BY train_cutoff, user_id, sku_id
)
SELECT
    user_id, sku_id,
    count(*)::INT AS n_models,
    round(sum(prob), 6) AS sum_prob,
    count(*) = 7 AS is_complete
FROM scores
GROUP BY user_id, sku_id
