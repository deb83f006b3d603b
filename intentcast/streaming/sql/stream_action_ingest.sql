-- The whole log, summarised by event date and type.
SELECT
    action_time::DATE AS event_date, action_type,
    count(*) AS n_events,
    count(*) FILTER (user_id IS NULL) AS n_anonymous,
    count(*) FILTER (log_date > action_time::DATE) AS n_late,
    count(DISTINCT sku_id) AS n_skus
FROM actions
GROUP BY ALL
