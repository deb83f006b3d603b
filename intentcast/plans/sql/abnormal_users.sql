-- The users with at least 100 events and no order.
WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, action_time::DATE) AS day_events
    FROM actions
    WHERE user_id IS NOT NULL
        AND action_time >= DATE '2016-02-01' AND action_time < DATE '2016-04-16'
)
SELECT
    user_id,
    count(*) AS n_events,
    count(*) FILTER (action_type = 2) AS n_carts,
    count(DISTINCT sku_id) AS n_skus,
    count(DISTINCT action_time::DATE) AS active_days,
    max(day_events) AS peak_day_events,
    user_id IN (SELECT user_id FROM users) AS has_profile
FROM events
GROUP BY user_id
HAVING count(*) >= 100 AND count(*) FILTER (action_type = 4) = 0
