-- Each pair's decayed sums as of the day after its latest event.
WITH events AS (
    SELECT *, max(action_time::DATE) OVER (PARTITION BY user_id, sku_id) + 1 AS as_of
    FROM actions
    WHERE user_id IS NOT NULL AND cate IS NOT NULL AND brand IS NOT NULL
)
SELECT
    user_id, sku_id, as_of,
    coalesce(sum(exp(-age)) FILTER (action_type = 1), 0) AS decay_browse,
    coalesce(sum(exp(-age)) FILTER (action_type = 2), 0) AS decay_cart,
    coalesce(sum(exp(-age)) FILTER (action_type = 3), 0) AS decay_uncart,
    coalesce(sum(exp(-age)) FILTER (action_type = 4), 0) AS decay_order,
    coalesce(sum(exp(-age)) FILTER (action_type = 5), 0) AS decay_follow,
    coalesce(sum(exp(-age)) FILTER (action_type = 6), 0) AS decay_click
FROM (SELECT *, date_sub('day', action_time, as_of::TIMESTAMP) AS age FROM events)
WHERE action_time >= as_of - 7
GROUP BY ALL
