-- How each trailing count goes with the label.
WITH features AS (
    SELECT
        slot, (slot // 6 + 1)::INT AS n_days, slot % 6 + 1 AS slot_type,
        'cnt_' || ['browse', 'cart', 'uncart', 'order', 'follow', 'click'][slot_type]
            || '_' || n_days || 'd' AS feature
    FROM range(42) AS t(slot)
), actual AS (
    SELECT DISTINCT user_id, sku_id, 1 AS ordered
    FROM actions
    WHERE user_id IS NOT NULL AND action_type = 4
        AND action_time >= DATE '2016-04-11' AND action_time < DATE '2016-04-16'
), candidates AS (
    SELECT DISTINCT user_id, sku_id
    FROM actions
    WHERE user_id IS NOT NULL AND cate = 8 AND brand IS NOT NULL
        AND action_time >= DATE '2016-04-04' AND action_time < DATE '2016-04-11'
), cells AS (
    SELECT user_id, sku_id, slot, count(*) AS n
    FROM actions JOIN features ON action_type = slot_type
    WHERE action_time >= DATE '2016-04-11' - n_days AND action_time < DATE '2016-04-11'
    GROUP BY ALL
), points AS (
    SELECT slot, coalesce(n, 0) AS x, coalesce(ordered, 0) AS y
    FROM (SELECT *, unnest(range(42)) AS slot FROM candidates)
    LEFT JOIN cells USING (user_id, sku_id, slot)
    LEFT JOIN actual USING (user_id, sku_id)
)
SELECT
    feature,
    count(*) FILTER (x > 0) AS n_nonzero,
    avg(x) FILTER (y = 1) AS mean_ordered,
    avg(x) FILTER (y = 0) AS mean_other,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM features LEFT JOIN points USING (slot)
GROUP BY feature
