-- F11 of the blend at each list length.
WITH scores AS (
    SELECT
        train_cutoff, user_id, sku_id, max(prob) AS prob
    FROM model_scores
    WHERE train_cutoff BETWEEN DATE '2016-03-29' AND DATE '2016-04-04'
    GROUP BY train_cutoff, user_id, sku_id
), blend AS (
    SELECT
        user_id, sku_id, round(sum(prob), 6) AS sum_prob,
        row_number() OVER (ORDER BY round(sum(prob), 6) DESC, user_id, sku_id) AS place
    FROM scores
    GROUP BY user_id, sku_id
    HAVING count(*) = 7
), lengths AS (
    SELECT i::INT AS k FROM range(100, 3001, 100) AS t(i)
), predicted AS (
    FROM blend JOIN lengths ON place <= k
    QUALIFY sum_prob = max(sum_prob) OVER (PARTITION BY k, user_id)
), actual AS (
    SELECT DISTINCT user_id, sku_id, 1 AS ordered
    FROM actions
    WHERE user_id IS NOT NULL AND action_type = 4
        AND action_time >= DATE '2016-04-09' AND action_time < DATE '2016-04-14'
), counts AS (
    SELECT
        k,
        count(DISTINCT place) AS n_pred,
        (SELECT count(*) FROM actual) AS n_actual,
        count(ordered) AS hits
    FROM lengths LEFT JOIN predicted USING (k) LEFT JOIN actual USING (user_id)
    GROUP BY k
)
SELECT
    *,
    if(n_pred = 0, 0, hits / n_pred) AS prec,
    if(n_actual = 0, 0, hits / n_actual) AS recall,
    if(hits = 0, 0, 6 * prec * recall / (prec + 5 * recall)) AS f11
FROM counts
