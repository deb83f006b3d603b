-- Means and Kolmogorov-Smirnov distance of each trailing count at two cutoffs.
WITH features AS (
    SELECT
        slot, (slot // 6 + 1)::INT AS n_days, slot % 6 + 1 AS slot_type,
        'cnt_' || ['browse', 'cart', 'uncart', 'order', 'follow', 'click'][slot_type]
            || '_' || n_days || 'd' AS feature
    FROM range(42) AS t(slot)
), cutoffs(cutoff, training) AS (
    VALUES (DATE '2016-04-09', true), (DATE '2016-04-16', false)
), events AS (
    FROM actions JOIN cutoffs ON action_time >= cutoff - 7 AND action_time < cutoff
    WHERE user_id IS NOT NULL
), cells AS (
    SELECT training, user_id, slot, count(*) AS n
    FROM events JOIN features ON action_type = slot_type AND action_time >= cutoff - n_days
    GROUP BY ALL
), points AS (
    SELECT training, slot, coalesce(n, 0) AS x
    FROM (SELECT *, unnest(range(42)) AS slot FROM (SELECT DISTINCT training, user_id FROM events))
    LEFT JOIN cells USING (training, user_id, slot)
), shares AS (
    SELECT
        *,
        sum(training::INT) OVER upto / nullif(sum(training::INT) OVER whole, 0) AS in_train,
        sum(1 - training::INT) OVER upto / nullif(sum(1 - training::INT) OVER whole, 0) AS in_score
    FROM points
    WINDOW whole AS (PARTITION BY slot), upto AS (PARTITION BY slot ORDER BY x)
)
SELECT
    feature,
    avg(x) FILTER (training) AS train_mean,
    avg(x) FILTER (NOT training) AS score_mean,
    max(abs(in_train - in_score)) AS ks_distance
FROM features LEFT JOIN shares USING (slot)
GROUP BY feature
