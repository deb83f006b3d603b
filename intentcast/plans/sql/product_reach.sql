-- Each product's distinct users over seven nested windows.
SELECT
    sku_id,
    count(DISTINCT user_id) FILTER (action_time >= DATE '2016-04-10') AS users_1d,
    count(DISTINCT user_id) FILTER (action_time >= DATE '2016-04-09') AS users_2d,
    count(DISTINCT user_id) FILTER (action_time >= DATE '2016-04-08') AS users_3d,
    count(DISTINCT user_id) FILTER (action_time >= DATE '2016-04-07') AS users_4d,
    count(DISTINCT user_id) FILTER (action_time >= DATE '2016-04-06') AS users_5d,
    count(DISTINCT user_id) FILTER (action_time >= DATE '2016-04-05') AS users_6d,
    count(DISTINCT user_id) FILTER (action_time >= DATE '2016-04-04') AS users_7d
FROM actions
WHERE action_time >= DATE '2016-04-04' AND action_time < DATE '2016-04-11'
GROUP BY sku_id
