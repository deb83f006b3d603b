-- Each user's best pair among those with at least four of seven votes.
WITH scores AS (
    SELECT
        train_cutoff, user_id, sku_id, max(prob) AS prob,
        row_number() OVER (PARTITION BY train_cutoff ORDER BY max(prob) DESC, user_id, sku_id)
            AS place
    FROM model_scores
    WHERE train_cutoff BETWEEN DATE '2016-03-29' AND DATE '2016-04-04'
    GROUP BY train_cutoff, user_id, sku_id
), qualified AS (
    SELECT
        user_id, sku_id,
        (count(*) FILTER (place <= 1500))::INT AS votes,
        round(sum(prob), 6) AS sum_prob
    FROM scores
    GROUP BY user_id, sku_id
    HAVING count(*) = 7 AND votes >= 4
)
SELECT * FROM qualified QUALIFY sum_prob = max(sum_prob) OVER (PARTITION BY user_id)
