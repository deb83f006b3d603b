-- Each event once.
SELECT DISTINCT user_id, sku_id, action_time, model_id, action_type, cate, brand
FROM actions
