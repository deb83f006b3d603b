-- F11 of the trend-weighted baseline at seven cutoffs.
WITH cutoffs AS (
    SELECT DATE '2016-04-05' + i::INT AS cutoff FROM range(7) AS t(i)
), scores AS (
    SELECT
        cutoff, user_id, sku_id,
        sum(CASE action_type WHEN 1 THEN 1 WHEN 2 THEN 6 WHEN 4 THEN 10 WHEN 5 THEN 3
            WHEN 6 THEN 1 ELSE 0 END) AS score
    FROM actions JOIN cutoffs ON action_time >= cutoff - 7 AND action_time < cutoff
    WHERE user_id IS NOT NULL
    GROUP BY cutoff, user_id, sku_id
    HAVING bool_or(cate = 8 AND brand IS NOT NULL)
), listed AS (
    SELECT *, row_number() OVER (PARTITION BY cutoff ORDER BY score DESC, user_id, sku_id) AS place
    FROM scores
    QUALIFY place <= 1500
), predicted AS (
    FROM listed QUALIFY score = max(score) OVER (PARTITION BY cutoff, user_id)
), orders AS (
    SELECT cutoff, user_id, sku_id, min(action_time) AS first_order_time
    FROM actions JOIN cutoffs ON action_time >= cutoff AND action_time < cutoff + 5
    WHERE action_type = 4 AND user_id IS NOT NULL
    GROUP BY ALL
), counts AS (
    SELECT
        cutoff,
        count(DISTINCT place) AS n_pred,
        (SELECT count(*) FROM orders AS o WHERE o.cutoff = cutoffs.cutoff) AS n_actual,
        count(first_order_time) AS hits
    FROM cutoffs LEFT JOIN predicted USING (cutoff) LEFT JOIN orders USING (cutoff, user_id)
    GROUP BY cutoff
)
SELECT
    *,
    if(n_pred = 0, 0, hits / n_pred) AS prec,
    if(n_actual = 0, 0, hits / n_actual) AS recall,
    if(hits = 0, 0, 6 * prec * recall / (prec + 5 * recall)) AS f11
FROM counts
