-- Each user's events of one week.
SELECT
    user_id,
    count(*) FILTER (action_type = 1) AS cnt_browse,
    count(*) FILTER (action_type = 2) AS cnt_cart,
    count(*) FILTER (action_type = 3) AS cnt_uncart,
    count(*) FILTER (action_type = 4) AS cnt_order,
    count(*) FILTER (action_type = 5) AS cnt_follow,
    count(*) FILTER (action_type = 6) AS cnt_click,
    count(*) AS inter_num,
    count(DISTINCT sku_id) AS n_skus
FROM actions
WHERE user_id IS NOT NULL AND action_time >= DATE '2016-04-02' AND action_time < DATE '2016-04-09'
GROUP BY ALL
