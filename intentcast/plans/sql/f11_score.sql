-- F11 of each model's prediction.
WITH scores AS (
    SELECT
        train_cutoff, user_id, sku_id, max(prob) AS prob,
        row_number() OVER (PARTITION BY train_cutoff ORDER BY max(prob) DESC, user_id, sku_id)
            AS place
    FROM model_scores
    GROUP BY train_cutoff, user_id, sku_id
), predicted AS (
    SELECT train_cutoff, user_id, sku_id, prob
    FROM scores
    WHERE place <= 1500
    QUALIFY prob = max(prob) OVER (PARTITION BY train_cutoff, user_id)
), actual AS (
    SELECT DISTINCT user_id, sku_id, 1 AS ordered
    FROM actions
    WHERE user_id IS NOT NULL AND action_type = 4
        AND action_time >= DATE '2016-04-09' AND action_time < DATE '2016-04-14'
), counts AS (
    SELECT
        train_cutoff,
        count(DISTINCT (user_id, predicted.sku_id)) AS n_pred,
        (SELECT count(*) FROM actual) AS n_actual,
        count(ordered) AS hits
    FROM predicted LEFT JOIN actual USING (user_id)
    GROUP BY train_cutoff
)
SELECT
    *,
    if(n_pred = 0, 0, hits / n_pred) AS prec,
    if(n_actual = 0, 0, hits / n_actual) AS recall,
    if(hits = 0, 0, 6 * prec * recall / (prec + 5 * recall)) AS f11
FROM counts
