-- Each event once, with its number of copies.
SELECT
    user_id, sku_id, action_time, model_id, action_type, cate, brand,
    count(*) AS copies,
    min(log_date) AS first_log_date
FROM actions
GROUP BY ALL
