-- Each pair's events of one week, by type.
SELECT
    user_id, sku_id,
    count(*) FILTER (action_type = 1) AS cnt_browse,
    count(*) FILTER (action_type = 2) AS cnt_cart,
    count(*) FILTER (action_type = 3) AS cnt_uncart,
    count(*) FILTER (action_type = 4) AS cnt_order,
    count(*) FILTER (action_type = 5) AS cnt_follow,
    count(*) FILTER (action_type = 6) AS cnt_click
FROM actions
WHERE user_id IS NOT NULL AND action_time >= DATE '2016-04-04' AND action_time < DATE '2016-04-11'
GROUP BY ALL
