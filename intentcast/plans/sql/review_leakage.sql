-- The products whose latest review values differ from those known at each cutoff.
WITH compared AS (
    SELECT
        cutoff, sku_id,
        arg_max(comment_num, dt) IS DISTINCT FROM arg_max(comment_num, dt) FILTER (dt < cutoff)
            AS comment_num,
        arg_max(has_bad, dt) IS DISTINCT FROM arg_max(has_bad, dt) FILTER (dt < cutoff)
            AS has_bad,
        arg_max(bad_rate, dt) IS DISTINCT FROM arg_max(bad_rate, dt) FILTER (dt < cutoff)
            AS bad_rate
    FROM (SELECT *, DATE '2016-04-05' + unnest(range(7))::INT AS cutoff FROM sku_comments)
    GROUP BY cutoff, sku_id
)
SELECT
    cutoff, field,
    count(*) AS n_skus,
    count(*) FILTER (differs) AS n_leaked,
    n_leaked / n_skus AS leaked_share
FROM (UNPIVOT compared ON comment_num, has_bad, bad_rate INTO NAME field VALUE differs)
GROUP BY cutoff, field
