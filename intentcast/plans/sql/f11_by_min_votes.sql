-- F11 of the voting blend at each threshold.
WITH scores AS (
    SELECT
        train_cutoff, user_id, sku_id, max(prob) AS prob,
        row_number() OVER (PARTITION BY train_cutoff ORDER BY max(prob) DESC, user_id, sku_id)
            AS place
    FROM model_scores
    WHERE train_cutoff BETWEEN DATE '2016-03-29' AND DATE '2016-04-04'
    GROUP BY train_cutoff, user_id, sku_id
), thresholds AS (
    SELECT i::INT AS min_votes FROM range(1, 8) AS t(i)
), voted AS (
    SELECT user_id, sku_id, count(*) FILTER (place <= 1500) AS votes, round(sum(prob), 6) AS total
    FROM scores
    GROUP BY user_id, sku_id
    HAVING count(*) = 7
), predicted AS (
    SELECT min_votes, user_id, row_number() OVER () AS row_id
    FROM voted JOIN thresholds ON votes >= min_votes
    QUALIFY total = max(total) OVER (PARTITION BY min_votes, user_id)
), actual AS (
    SELECT DISTINCT user_id, sku_id, 1 AS ordered
    FROM actions
    WHERE user_id IS NOT NULL AND action_type = 4
        AND action_time >= DATE '2016-04-09' AND action_time < DATE '2016-04-14'
), counts AS (
    SELECT
        min_votes,
        count(DISTINCT row_id) AS n_pred,
        (SELECT count(*) FROM actual) AS n_actual,
        count(ordered) AS hits
    FROM thresholds LEFT JOIN predicted USING (min_votes) LEFT JOIN actual USING (user_id)
    GROUP BY min_votes
)
SELECT
    *,
    if(n_pred = 0, 0, hits / n_pred) AS prec,
    if(n_actual = 0, 0, hits / n_actual) AS recall,
    if(hits = 0, 0, 6 * prec * recall / (prec + 5 * recall)) AS f11
FROM counts
