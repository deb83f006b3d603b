-- The users who order in the five days from the cutoff.
SELECT DISTINCT user_id, 1 AS label
FROM actions
WHERE user_id IS NOT NULL AND action_type = 4
    AND action_time >= DATE '2016-04-09' AND action_time < DATE '2016-04-14'
