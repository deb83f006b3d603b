-- Each pair's time-decayed sums, per category and brand.
SELECT
    user_id, sku_id, cate, brand,
    coalesce(sum(exp(-age)) FILTER (action_type = 1), 0) AS decay_browse,
    coalesce(sum(exp(-age)) FILTER (action_type = 2), 0) AS decay_cart,
    coalesce(sum(exp(-age)) FILTER (action_type = 3), 0) AS decay_uncart,
    coalesce(sum(exp(-age)) FILTER (action_type = 4), 0) AS decay_order,
    coalesce(sum(exp(-age)) FILTER (action_type = 5), 0) AS decay_follow,
    coalesce(sum(exp(-age)) FILTER (action_type = 6), 0) AS decay_click
FROM (SELECT *, date_sub('day', action_time, TIMESTAMP '2016-04-11') AS age FROM actions)
WHERE user_id IS NOT NULL AND cate IS NOT NULL AND brand IS NOT NULL
    AND action_time >= DATE '2016-04-04' AND action_time < DATE '2016-04-11'
GROUP BY ALL
