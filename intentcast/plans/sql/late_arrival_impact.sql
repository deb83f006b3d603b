-- The events of each cutoff's week that reached the log on or after the cutoff.
SELECT
    cutoff, action_type,
    count(*) AS n_events,
    count(*) FILTER (log_date >= cutoff) AS n_too_late,
    n_too_late / n_events AS late_share
FROM (SELECT *, action_time::DATE + unnest(range(1, 8))::INT AS cutoff FROM actions)
GROUP BY cutoff, action_type
