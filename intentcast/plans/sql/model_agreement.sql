-- Score correlation and top-1500 overlap of every two models.
WITH scores AS (
    SELECT
        train_cutoff, user_id, sku_id, max(prob) AS prob,
        row_number() OVER (PARTITION BY train_cutoff ORDER BY max(prob) DESC, user_id, sku_id)
            AS place
    FROM model_scores
    WHERE train_cutoff BETWEEN DATE '2016-03-29' AND DATE '2016-04-04'
    GROUP BY train_cutoff, user_id, sku_id
), models AS (
    SELECT DISTINCT train_cutoff FROM scores
), couples AS (
    SELECT a.train_cutoff AS cutoff_a, b.train_cutoff AS cutoff_b
    FROM models AS a JOIN models AS b ON a.train_cutoff < b.train_cutoff
), shared AS (
    SELECT
        a.train_cutoff AS cutoff_a, b.train_cutoff AS cutoff_b, a.prob AS x, b.prob AS y,
        greatest(a.place, b.place) AS worse_place
    FROM scores AS a JOIN scores AS b USING (user_id, sku_id)
)
SELECT
    cutoff_a, cutoff_b,
    count(x) AS n_shared,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation,
    count(*) FILTER (worse_place <= 1500) AS top_overlap
FROM couples LEFT JOIN shared USING (cutoff_a, cutoff_b)
GROUP BY cutoff_a, cutoff_b
