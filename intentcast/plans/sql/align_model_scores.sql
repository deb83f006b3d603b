-- The pairs that all seven models list, side by side.
WITH scores AS (
    SELECT
        train_cutoff, user_id, sku_id, max(prob) AS prob
    FROM model_scores
    WHERE train_cutoff BETWEEN DATE '2016-03-29' AND DATE '2016-04-04'
    GROUP BY train_cutoff, user_id, sku_id
)
SELECT
    user_id, sku_id,
    max(prob) FILTER (train_cutoff = DATE '2016-03-29') AS prob_1,
    max(prob) FILTER (train_cutoff = DATE '2016-03-30') AS prob_2,
    max(prob) FILTER (train_cutoff = DATE '2016-03-31') AS prob_3,
    max(prob) FILTER (train_cutoff = DATE '2016-04-01') AS prob_4,
    max(prob) FILTER (train_cutoff = DATE '2016-04-02') AS prob_5,
    max(prob) FILTER (train_cutoff = DATE '2016-04-03') AS prob_6,
    max(prob) FILTER (train_cutoff = DATE '2016-04-04') AS prob_7,
    round(sum(prob), 6) AS sum_prob
FROM scores
GROUP BY user_id, sku_id
HAVING count(*) = 7
