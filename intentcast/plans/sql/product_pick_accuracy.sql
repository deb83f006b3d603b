-- How often each model's predicted product is the one that its user orders.
WITH scores AS (
    SELECT
        train_cutoff, user_id, sku_id, max(prob) AS prob,
        row_number() OVER (PARTITION BY train_cutoff ORDER BY max(prob) DESC, user_id, sku_id)
            AS place
    FROM model_scores
    GROUP BY train_cutoff, user_id, sku_id
), predicted AS (
    SELECT train_cutoff, user_id, sku_id, prob
    FROM scores
    WHERE place <= 1500
    QUALIFY prob = max(prob) OVER (PARTITION BY train_cutoff, user_id)
), actual AS (
    SELECT DISTINCT user_id, sku_id, 1 AS ordered
    FROM actions
    WHERE user_id IS NOT NULL AND action_type = 4 AND cate = 8
        AND action_time >= DATE '2016-04-09' AND action_time < DATE '2016-04-14'
), counts AS (
    SELECT
        train_cutoff,
        count(*) AS n_pred,
        count(*) FILTER (user_id IN (SELECT user_id FROM actual)) AS buyer_hits,
        count(ordered) AS pair_hits
    FROM predicted LEFT JOIN actual USING (user_id, sku_id)
    GROUP BY train_cutoff
)
SELECT *, if(buyer_hits = 0, 0, pair_hits / buyer_hits) AS accuracy FROM counts
