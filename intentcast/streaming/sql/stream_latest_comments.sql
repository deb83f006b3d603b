-- Each product's latest review state.
SELECT
    sku_id,
    max(dt) AS last_dt,
    arg_max(comment_num, dt) FILTER (comment_num IS NOT NULL) AS comment_num,
    arg_max(has_bad, dt) FILTER (has_bad IS NOT NULL) AS has_bad,
    arg_max(bad_rate, dt) FILTER (bad_rate IS NOT NULL) AS bad_rate
FROM sku_comments
GROUP BY sku_id
