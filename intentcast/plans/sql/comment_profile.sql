-- Each product's latest review state.
SELECT
    sku_id, has_bad, bad_rate,
    (comment_num IS NOT DISTINCT FROM 0)::INT AS comment_num_0,
    (comment_num IS NOT DISTINCT FROM 1)::INT AS comment_num_1,
    (comment_num IS NOT DISTINCT FROM 2)::INT AS comment_num_2,
    (comment_num IS NOT DISTINCT FROM 3)::INT AS comment_num_3,
    (comment_num IS NOT DISTINCT FROM 4)::INT AS comment_num_4
FROM (
    SELECT
        sku_id,
        arg_max(comment_num, dt) FILTER (comment_num IS NOT NULL) AS comment_num,
        arg_max(has_bad, dt) FILTER (has_bad IS NOT NULL) AS has_bad,
        arg_max(bad_rate, dt) FILTER (bad_rate IS NOT NULL) AS bad_rate
    FROM sku_comments
    GROUP BY sku_id
)
