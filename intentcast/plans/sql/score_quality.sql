-- Log-loss of each model, and its AUC by the Mann-Whitney rank sum.
WITH scores AS (
    SELECT
        train_cutoff, user_id, sku_id, max(prob) AS prob
    FROM model_scores
    GROUP BY train_cutoff, user_id, sku_id
), actual AS (
    SELECT DISTINCT user_id, sku_id, 1 AS ordered
    FROM actions
    WHERE user_id IS NOT NULL AND action_type = 4
        AND action_time >= DATE '2016-04-09' AND action_time < DATE '2016-04-14'
), points AS (
    SELECT
        train_cutoff, prob, ordered,
        rank() OVER (PARTITION BY train_cutoff ORDER BY prob)
            + (count(*) OVER (PARTITION BY train_cutoff, prob) - 1) / 2 AS mid_rank
    FROM scores LEFT JOIN actual USING (user_id, sku_id)
)
SELECT
    train_cutoff,
    count(*) AS n_pairs,
    count(ordered) AS n_positive,
    avg(-ln(greatest(if(ordered = 1, prob, 1 - prob), 1e-15))) AS log_loss,
    (sum(mid_rank * ordered) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * (n_pairs - n_positive), 0) AS auc
FROM points
GROUP BY train_cutoff
