-- Each pair's daily counts over the whole log at once.
SELECT
    action_time::DATE AS event_date, user_id, sku_id,
    count(*) FILTER (action_type = 1) AS cnt_browse,
    count(*) FILTER (action_type = 2) AS cnt_cart,
    count(*) FILTER (action_type = 3) AS cnt_uncart,
    count(*) FILTER (action_type = 4) AS cnt_order,
    count(*) FILTER (action_type = 5) AS cnt_follow,
    count(*) FILTER (action_type = 6) AS cnt_click,
    count(*) AS n_events,
    max(log_date) AS last_log_date
FROM actions
WHERE user_id IS NOT NULL
GROUP BY ALL
