-- Order rates by the age of a pair's latest action of each type.
WITH actual AS (
    SELECT DISTINCT user_id, sku_id, 1 AS ordered
    FROM actions
    WHERE user_id IS NOT NULL AND action_type = 4
        AND action_time >= DATE '2016-04-11' AND action_time < DATE '2016-04-16'
), latest AS (
    SELECT user_id, sku_id, action_type, max(action_time) AS action_time
    FROM actions
    WHERE user_id IS NOT NULL AND action_type BETWEEN 1 AND 6
        AND action_time >= DATE '2016-02-01' AND action_time < DATE '2016-04-11'
    GROUP BY ALL
)
SELECT
    action_type,
    date_sub('day', action_time, TIMESTAMP '2016-04-11')::INT AS age_days,
    count(*) AS n_pairs,
    count(ordered) AS n_ordered,
    count(ordered) / count(*) AS order_rate
FROM latest LEFT JOIN actual USING (user_id, sku_id)
GROUP BY ALL
