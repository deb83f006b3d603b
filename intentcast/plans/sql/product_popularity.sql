-- Each product's events and trend score of one week.
SELECT
    sku_id,
    count(*) AS cnt,
    sum(CASE action_type WHEN 1 THEN 0.1 WHEN 2 THEN 0.6 WHEN 4 THEN 1 WHEN 5 THEN 0.3
        WHEN 6 THEN 0.1 ELSE 0 END)::DOUBLE AS trend
FROM actions
WHERE action_time >= DATE '2016-04-04' AND action_time < DATE '2016-04-11'
GROUP BY sku_id
