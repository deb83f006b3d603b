-- The features of every active user.
WITH slots AS (
    SELECT slot, (slot // 6 + 1)::INT AS n_days, slot % 6 + 1 AS slot_type FROM range(42) AS t(slot)
), events AS (
    SELECT *, date_sub('day', action_time, TIMESTAMP '2016-04-16') AS age
    FROM actions
    WHERE user_id IS NOT NULL
        AND action_time >= DATE '2016-04-09' AND action_time < DATE '2016-04-16'
), totals AS (
    SELECT
        user_id,
        count(*) AS inter_num,
        coalesce(sum(exp(-age)) FILTER (action_type = 1), 0) AS decay_browse,
        coalesce(sum(exp(-age)) FILTER (action_type = 2), 0) AS decay_cart,
        coalesce(sum(exp(-age)) FILTER (action_type = 3), 0) AS decay_uncart,
        coalesce(sum(exp(-age)) FILTER (action_type = 4), 0) AS decay_order,
        coalesce(sum(exp(-age)) FILTER (action_type = 5), 0) AS decay_follow,
        coalesce(sum(exp(-age)) FILTER (action_type = 6), 0) AS decay_click
    FROM events
    GROUP BY user_id
), cells AS (
    SELECT user_id, slot, count(*) AS n
    FROM events JOIN slots ON action_type = slot_type AND action_time >= DATE '2016-04-16' - n_days
    GROUP BY ALL
), lists AS (
    SELECT user_id, list(coalesce(n, 0) ORDER BY slot) AS cnt
    FROM (SELECT user_id, unnest(range(42)) AS slot FROM totals)
    LEFT JOIN cells USING (user_id, slot)
    GROUP BY user_id
), recent AS (
    SELECT
        user_id,
        if(cnt_browse = 0, sign(cnt_order), cnt_order / cnt_browse) AS ratio_order_browse_7d,
        if(cnt_cart = 0, sign(cnt_order), cnt_order / cnt_cart) AS ratio_order_cart_7d,
        if(cnt_cart = 0, sign(cnt_uncart), cnt_uncart / cnt_cart) AS ratio_uncart_cart_7d,
        if(cnt_follow = 0, sign(cnt_order), cnt_order / cnt_follow) AS ratio_order_follow_7d,
        if(cnt_click = 0, sign(cnt_order), cnt_order / cnt_click) AS ratio_order_click_7d,
        round(ln(1 + cnt_order) - ln(1 + cnt_browse), 2) + 0.0 AS logratio_order_browse_7d,
        round(ln(1 + cnt_order) - ln(1 + cnt_cart), 2) + 0.0 AS logratio_order_cart_7d,
        round(ln(1 + cnt_order) - ln(1 + cnt_follow), 2) + 0.0 AS logratio_order_follow_7d,
        round(ln(1 + cnt_order) - ln(1 + cnt_click), 2) + 0.0 AS logratio_order_click_7d,
        round(ln(1 + cnt_uncart) - ln(1 + cnt_cart), 2) + 0.0 AS logratio_uncart_cart_7d
    FROM (
        SELECT
            user_id,
            count(*) FILTER (action_type = 1) AS cnt_browse,
            count(*) FILTER (action_type = 2) AS cnt_cart,
            count(*) FILTER (action_type = 3) AS cnt_uncart,
            count(*) FILTER (action_type = 4) AS cnt_order,
            count(*) FILTER (action_type = 5) AS cnt_follow,
            count(*) FILTER (action_type = 6) AS cnt_click
        FROM actions
        WHERE action_time >= DATE '2016-04-09' AND action_time < DATE '2016-04-16'
        GROUP BY user_id
    )
), history AS (
    SELECT
        user_id,
        if(cnt_browse = 0, sign(cnt_order), cnt_order / cnt_browse) AS ratio_order_browse_hist,
        if(cnt_cart = 0, sign(cnt_order), cnt_order / cnt_cart) AS ratio_order_cart_hist,
        if(cnt_cart = 0, sign(cnt_uncart), cnt_uncart / cnt_cart) AS ratio_uncart_cart_hist,
        if(cnt_follow = 0, sign(cnt_order), cnt_order / cnt_follow) AS ratio_order_follow_hist,
        if(cnt_click = 0, sign(cnt_order), cnt_order / cnt_click) AS ratio_order_click_hist,
        round(ln(1 + cnt_order) - ln(1 + cnt_browse), 2) + 0.0 AS logratio_order_browse_hist,
        round(ln(1 + cnt_order) - ln(1 + cnt_cart), 2) + 0.0 AS logratio_order_cart_hist,
        round(ln(1 + cnt_order) - ln(1 + cnt_follow), 2) + 0.0 AS logratio_order_follow_hist,
        round(ln(1 + cnt_order) - ln(1 + cnt_click), 2) + 0.0 AS logratio_order_click_hist,
        round(ln(1 + cnt_uncart) - ln(1 + cnt_cart), 2) + 0.0 AS logratio_uncart_cart_hist
    FROM (
        SELECT
            user_id,
            count(*) FILTER (action_type = 1) AS cnt_browse,
            count(*) FILTER (action_type = 2) AS cnt_cart,
            count(*) FILTER (action_type = 3) AS cnt_uncart,
            count(*) FILTER (action_type = 4) AS cnt_order,
            count(*) FILTER (action_type = 5) AS cnt_follow,
            count(*) FILTER (action_type = 6) AS cnt_click
        FROM actions
        WHERE action_time >= DATE '2016-02-01' AND action_time < DATE '2016-04-16'
        GROUP BY user_id
    )
), accounts AS (
    SELECT
        user_id, sex, user_lv_cd,
        coalesce(list_position(
            ['-1', '15岁以下', '16-25岁', '26-35岁', '36-45岁', '46-55岁', '56岁以上'], age
        ) - 1, -1) AS band,
        len([d FOR d IN [10, 30, 60, 120, 360] IF d <= DATE '2016-04-16' - user_reg_tm])::INT
            AS reg_time
    FROM users
    WHERE user_reg_tm <= DATE '2016-04-16'
)
SELECT
    user_id,
    flatten([
        [(v IS NOT DISTINCT FROM band)::INT FOR v IN [-1, 0, 1, 2, 3, 4, 5, 6]],
        [(v IS NOT DISTINCT FROM sex)::INT FOR v IN [0, 1, 2]],
        [(v IS NOT DISTINCT FROM user_lv_cd)::INT FOR v IN [1, 2, 3, 4, 5]],
        [(v IS NOT DISTINCT FROM reg_time)::INT FOR v IN [0, 1, 2, 3, 4, 5]]
    ]) AS one_hot,
    recent.* EXCLUDE (user_id),
    history.* EXCLUDE (user_id),
    totals.* EXCLUDE (user_id),
    cnt
FROM totals
JOIN lists USING (user_id)
JOIN recent USING (user_id)
JOIN history USING (user_id)
LEFT JOIN accounts USING (user_id)
