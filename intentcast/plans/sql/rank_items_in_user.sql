-- Each pair's rank within its user. Decimal weights make the sums, and so the ties, exact.
WITH scores AS (
    SELECT
        user_id, sku_id,
        sum(if(action_type = 1, exp(-age), 0)::DECIMAL(18, 15)) AS score_browse,
        sum(if(action_type = 2, exp(-age), 0)::DECIMAL(18, 15)) AS score_cart,
        sum(if(action_type = 3, exp(-age), 0)::DECIMAL(18, 15)) AS score_uncart,
        sum(if(action_type = 4, exp(-age), 0)::DECIMAL(18, 15)) AS score_order,
        sum(if(action_type = 5, exp(-age), 0)::DECIMAL(18, 15)) AS score_follow,
        sum(if(action_type = 6, exp(-age), 0)::DECIMAL(18, 15)) AS score_click
    FROM (SELECT *, date_sub('day', action_time, TIMESTAMP '2016-04-11') AS age FROM actions)
    WHERE user_id IS NOT NULL AND cate IS NOT NULL AND brand IS NOT NULL
        AND action_time >= DATE '2016-04-04' AND action_time < DATE '2016-04-11'
    GROUP BY ALL
)
SELECT
    user_id, sku_id,
    rank() OVER (PARTITION BY user_id ORDER BY score_browse DESC)::INT AS rank_in_user_browse,
    rank() OVER (PARTITION BY user_id ORDER BY score_cart DESC)::INT AS rank_in_user_cart,
    rank() OVER (PARTITION BY user_id ORDER BY score_uncart DESC)::INT AS rank_in_user_uncart,
    rank() OVER (PARTITION BY user_id ORDER BY score_order DESC)::INT AS rank_in_user_order,
    rank() OVER (PARTITION BY user_id ORDER BY score_follow DESC)::INT AS rank_in_user_follow,
    rank() OVER (PARTITION BY user_id ORDER BY score_click DESC)::INT AS rank_in_user_click
FROM scores
