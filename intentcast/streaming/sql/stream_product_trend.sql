-- Each product's events and trend score of the week before every cutoff.
SELECT
    action_time::DATE + ahead::INT AS cutoff, sku_id,
    count(*) AS cnt,
    sum(CASE action_type WHEN 1 THEN 0.1 WHEN 2 THEN 0.6 WHEN 4 THEN 1 WHEN 5 THEN 0.3
        WHEN 6 THEN 0.1 ELSE 0 END)::DOUBLE AS trend
FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM actions)
GROUP BY ALL
