-- The candidates of seven cutoffs with their first order.
WITH cutoffs AS (
    SELECT DATE '2016-04-05' + i::INT AS cutoff FROM range(7) AS t(i)
), candidates AS (
    SELECT DISTINCT cutoff, user_id, sku_id
    FROM actions JOIN cutoffs ON action_time >= cutoff - 7 AND action_time < cutoff
    WHERE user_id IS NOT NULL AND cate = 8 AND brand IS NOT NULL
), orders AS (
    SELECT cutoff, user_id, sku_id, min(action_time) AS first_order_time
    FROM actions JOIN cutoffs ON action_time >= cutoff AND action_time < cutoff + 5
    WHERE action_type = 4 AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT cutoff, user_id, sku_id, (first_order_time IS NOT NULL)::INT AS label, first_order_time
FROM candidates LEFT JOIN orders USING (cutoff, user_id, sku_id)
