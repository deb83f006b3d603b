-- Each model's scores and order rates by decile.
WITH scores AS (
    SELECT
        train_cutoff, user_id, sku_id, max(prob) AS prob,
        row_number() OVER (PARTITION BY train_cutoff ORDER BY max(prob) DESC, user_id, sku_id)
            AS place
    FROM model_scores
    GROUP BY train_cutoff, user_id, sku_id
), actual AS (
    SELECT DISTINCT user_id, sku_id, 1 AS ordered
    FROM actions
    WHERE user_id IS NOT NULL AND action_type = 4
        AND action_time >= DATE '2016-04-09' AND action_time < DATE '2016-04-14'
), points AS (
    SELECT
        train_cutoff, prob, ordered,
        (10 * (place - 1) // count(*) OVER (PARTITION BY train_cutoff) + 1)::INT AS decile
    FROM scores LEFT JOIN actual USING (user_id, sku_id)
)
SELECT
    train_cutoff, decile,
    count(*) AS n_pairs,
    count(ordered) AS n_positive,
    avg(prob) AS mean_prob,
    count(ordered) / count(*) AS order_rate,
    coalesce(sum(count(ordered)) OVER (PARTITION BY train_cutoff ORDER BY decile)
        / nullif(sum(count(ordered)) OVER (PARTITION BY train_cutoff), 0), 0) AS captured
FROM points
GROUP BY train_cutoff, decile
