-- Each pair's events over seven nested windows.
SELECT
    user_id, sku_id,
    count(*) FILTER (action_type = 1 AND action_time >= DATE '2016-04-10') AS cnt_browse_1d,
    count(*) FILTER (action_type = 2 AND action_time >= DATE '2016-04-10') AS cnt_cart_1d,
    count(*) FILTER (action_type = 3 AND action_time >= DATE '2016-04-10') AS cnt_uncart_1d,
    count(*) FILTER (action_type = 4 AND action_time >= DATE '2016-04-10') AS cnt_order_1d,
    count(*) FILTER (action_type = 5 AND action_time >= DATE '2016-04-10') AS cnt_follow_1d,
    count(*) FILTER (action_type = 6 AND action_time >= DATE '2016-04-10') AS cnt_click_1d,
    count(*) FILTER (action_type = 1 AND action_time >= DATE '2016-04-09') AS cnt_browse_2d,
    count(*) FILTER (action_type = 2 AND action_time >= DATE '2016-04-09') AS cnt_cart_2d,
    count(*) FILTER (action_type = 3 AND action_time >= DATE '2016-04-09') AS cnt_uncart_2d,
    count(*) FILTER (action_type = 4 AND action_time >= DATE '2016-04-09') AS cnt_order_2d,
    count(*) FILTER (action_type = 5 AND action_time >= DATE '2016-04-09') AS cnt_follow_2d,
    count(*) FILTER (action_type = 6 AND action_time >= DATE '2016-04-09') AS cnt_click_2d,
    count(*) FILTER (action_type = 1 AND action_time >= DATE '2016-04-08') AS cnt_browse_3d,
    count(*) FILTER (action_type = 2 AND action_time >= DATE '2016-04-08') AS cnt_cart_3d,
    count(*) FILTER (action_type = 3 AND action_time >= DATE '2016-04-08') AS cnt_uncart_3d,
    count(*) FILTER (action_type = 4 AND action_time >= DATE '2016-04-08') AS cnt_order_3d,
    count(*) FILTER (action_type = 5 AND action_time >= DATE '2016-04-08') AS cnt_follow_3d,
    count(*) FILTER (action_type = 6 AND action_time >= DATE '2016-04-08') AS cnt_click_3d,
    count(*) FILTER (action_type = 1 AND action_time >= DATE '2016-04-07') AS cnt_browse_4d,
    count(*) FILTER (action_type = 2 AND action_time >= DATE '2016-04-07') AS cnt_cart_4d,
    count(*) FILTER (action_type = 3 AND action_time >= DATE '2016-04-07') AS cnt_uncart_4d,
    count(*) FILTER (action_type = 4 AND action_time >= DATE '2016-04-07') AS cnt_order_4d,
    count(*) FILTER (action_type = 5 AND action_time >= DATE '2016-04-07') AS cnt_follow_4d,
    count(*) FILTER (action_type = 6 AND action_time >= DATE '2016-04-07') AS cnt_click_4d,
    count(*) FILTER (action_type = 1 AND action_time >= DATE '2016-04-06') AS cnt_browse_5d,
    count(*) FILTER (action_type = 2 AND action_time >= DATE '2016-04-06') AS cnt_cart_5d,
    count(*) FILTER (action_type = 3 AND action_time >= DATE '2016-04-06') AS cnt_uncart_5d,
    count(*) FILTER (action_type = 4 AND action_time >= DATE '2016-04-06') AS cnt_order_5d,
    count(*) FILTER (action_type = 5 AND action_time >= DATE '2016-04-06') AS cnt_follow_5d,
    count(*) FILTER (action_type = 6 AND action_time >= DATE '2016-04-06') AS cnt_click_5d,
    count(*) FILTER (action_type = 1 AND action_time >= DATE '2016-04-05') AS cnt_browse_6d,
    count(*) FILTER (action_type = 2 AND action_time >= DATE '2016-04-05') AS cnt_cart_6d,
    count(*) FILTER (action_type = 3 AND action_time >= DATE '2016-04-05') AS cnt_uncart_6d,
    count(*) FILTER (action_type = 4 AND action_time >= DATE '2016-04-05') AS cnt_order_6d,
    count(*) FILTER (action_type = 5 AND action_time >= DATE '2016-04-05') AS cnt_follow_6d,
    count(*) FILTER (action_type = 6 AND action_time >= DATE '2016-04-05') AS cnt_click_6d,
    count(*) FILTER (action_type = 1 AND action_time >= DATE '2016-04-04') AS cnt_browse_7d,
    count(*) FILTER (action_type = 2 AND action_time >= DATE '2016-04-04') AS cnt_cart_7d,
    count(*) FILTER (action_type = 3 AND action_time >= DATE '2016-04-04') AS cnt_uncart_7d,
    count(*) FILTER (action_type = 4 AND action_time >= DATE '2016-04-04') AS cnt_order_7d,
    count(*) FILTER (action_type = 5 AND action_time >= DATE '2016-04-04') AS cnt_follow_7d,
    count(*) FILTER (action_type = 6 AND action_time >= DATE '2016-04-04') AS cnt_click_7d
FROM actions
WHERE user_id IS NOT NULL AND action_time >= DATE '2016-04-04' AND action_time < DATE '2016-04-11'
GROUP BY ALL
