-- The events of one week.
SELECT user_id, sku_id, action_time, model_id, action_type, cate, brand
FROM actions
WHERE action_time >= DATE '2016-04-04' AND action_time < DATE '2016-04-11'
