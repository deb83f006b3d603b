-- Each pair's ranks for six types and seven windows. Decimal weights make ties exact.
WITH slots AS (
    SELECT slot, (slot // 6 + 1)::INT AS n_days, slot % 6 + 1 AS slot_type FROM range(42) AS t(slot)
), events AS (
    SELECT
        *,
        date_sub('day', action_time, TIMESTAMP '2016-04-11') AS age,
        DATE '2016-04-11' - action_time::DATE AS days_back,
        cate IS NOT NULL AND brand IS NOT NULL AS attributed
    FROM actions
    WHERE user_id IS NOT NULL
        AND action_time >= DATE '2016-04-11' - 7 AND action_time < DATE '2016-04-11'
), cells AS (
    SELECT
        user_id, sku_id, slot,
        count(*) FILTER (action_type = slot_type) AS n,
        bool_or(attributed) AS active,
        sum(if(attributed AND action_type = slot_type, exp(-age), 0)::DECIMAL(18, 15)) AS score
    FROM events JOIN slots ON days_back <= n_days
    GROUP BY ALL
), ranked AS (
    SELECT
        user_id, sku_id, slot,
        rank() OVER (PARTITION BY user_id, slot ORDER BY score DESC)::INT AS in_user,
        rank() OVER (PARTITION BY sku_id, slot ORDER BY score DESC)::INT AS in_item
    FROM cells
    WHERE active
), lists AS (
    SELECT
        user_id, sku_id,
        list(coalesce(in_user, 0) ORDER BY slot) AS rank_in_user,
        list(coalesce(in_item, 0) ORDER BY slot) AS rank_in_item,
        list(coalesce(n, 0) ORDER BY slot) AS cnt
    FROM (SELECT *, unnest(range(42)) AS slot FROM (SELECT DISTINCT user_id, sku_id FROM events))
    LEFT JOIN cells USING (user_id, sku_id, slot)
    LEFT JOIN ranked USING (user_id, sku_id, slot)
    GROUP BY ALL
)
SELECT user_id, sku_id, rank_in_user, rank_in_item
FROM lists SEMI JOIN ranked USING (user_id, sku_id)
