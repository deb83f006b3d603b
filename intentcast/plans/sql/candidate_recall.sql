-- The candidates and the covered orders of each window length.
WITH actual AS (
    SELECT DISTINCT user_id, sku_id, 1 AS ordered
    FROM actions
    WHERE user_id IS NOT NULL AND action_type = 4 AND cate = 8
        AND action_time >= DATE '2016-04-11' AND action_time < DATE '2016-04-16'
), lengths AS (
    SELECT i::INT AS window_days FROM range(1, 32) AS t(i)
), nominated AS (
    SELECT DISTINCT window_days, user_id, sku_id
    FROM actions JOIN lengths ON action_time >= DATE '2016-04-11' - window_days
    WHERE action_time < DATE '2016-04-11' AND user_id IS NOT NULL AND cate = 8 AND brand IS NOT NULL
)
SELECT
    *,
    if(ordered_pairs = 0, 0, covered / ordered_pairs) AS recall,
    if(candidates = 0, 0, covered / candidates) AS positive_rate
FROM (
    SELECT
        window_days,
        count(sku_id) AS candidates,
        (SELECT count(*) FROM actual) AS ordered_pairs,
        count(ordered) AS covered
    FROM lengths LEFT JOIN nominated USING (window_days) LEFT JOIN actual USING (user_id, sku_id)
    GROUP BY window_days
)
