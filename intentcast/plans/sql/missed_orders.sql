WITH listed AS (
    SELECT train_cutoff, user_id, sku_id, max(prob) AS prob
    FROM model_scores
    WHERE train_cutoff BETWEEN DATE '2016-03-29' AND DATE '2016-04-04'
    GROUP BY ALL
), blend AS (
    SELECT user_id, sku_id, round(sum(prob), 6) AS total FROM listed GROUP BY ALL HAVING count(*) = 7
), ranked AS (
    SELECT
        user_id, sku_id,
        row_number() OVER (ORDER BY total DESC, user_id, sku_id) AS blend_rank,
        total = max(total) OVER (PARTITION BY user_id) AS is_best
    FROM blend
), orders AS (
    SELECT user_id, sku_id, count(*) FILTER (cate = 8) > 0 AS in_category
    FROM actions
    WHERE user_id IS NOT NULL AND action_type = 4
        AND action_time >= DATE '2016-04-09' AND action_time < DATE '2016-04-14'
    GROUP BY ALL
), earlier AS (
    SELECT
        user_id, sku_id,
        count(*) FILTER (cate = 8 AND brand IS NOT NULL AND action_time >= DATE '2016-04-02') AS n
    FROM actions
    WHERE action_time < DATE '2016-04-09'
    GROUP BY ALL
)
SELECT
    user_id, sku_id, blend_rank,
    CASE
        WHEN blend_rank <= 1000 AND is_best THEN 'picked'
        WHEN blend_rank <= 1000 THEN 'not_users_best'
        WHEN blend_rank > 1000 THEN 'below_cut'
        WHEN n > 0 THEN 'unscored'
        WHEN NOT in_category THEN 'other_category'
        WHEN n = 0 THEN 'seen_before'
        ELSE 'unseen'
    END AS outcome
FROM orders LEFT JOIN ranked USING (user_id, sku_id) LEFT JOIN earlier USING (user_id, sku_id)
