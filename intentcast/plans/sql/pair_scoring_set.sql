-- The features of every candidate pair.
WITH slots AS (
    SELECT slot, (slot // 6 + 1)::INT AS n_days, slot % 6 + 1 AS slot_type FROM range(42) AS t(slot)
), events AS (
    SELECT
        *,
        date_sub('day', action_time, TIMESTAMP '2016-04-16') AS age,
        DATE '2016-04-16' - action_time::DATE AS days_back,
        cate IS NOT NULL AND brand IS NOT NULL AS attributed
    FROM actions
    WHERE user_id IS NOT NULL
        AND action_time >= DATE '2016-04-16' - 7 AND action_time < DATE '2016-04-16'
), cells AS (
    SELECT
        user_id, sku_id, slot,
        count(*) FILTER (action_type = slot_type) AS n,
        bool_or(attributed) AS active,
        sum(if(attributed AND action_type = slot_type, exp(-age), 0)::DECIMAL(18, 15)) AS score
    FROM events JOIN slots ON days_back <= n_days
    GROUP BY ALL
), ranked AS (
    SELECT
        user_id, sku_id, slot,
        rank() OVER (PARTITION BY user_id, slot ORDER BY score DESC)::INT AS in_user,
        rank() OVER (PARTITION BY sku_id, slot ORDER BY score DESC)::INT AS in_item
    FROM cells
    WHERE active
), lists AS (
    SELECT
        user_id, sku_id,
        list(coalesce(in_user, 0) ORDER BY slot) AS rank_in_user,
        list(coalesce(in_item, 0) ORDER BY slot) AS rank_in_item,
        list(coalesce(n, 0) ORDER BY slot) AS cnt
    FROM (SELECT *, unnest(range(42)) AS slot FROM (SELECT DISTINCT user_id, sku_id FROM events))
    LEFT JOIN cells USING (user_id, sku_id, slot)
    LEFT JOIN ranked USING (user_id, sku_id, slot)
    GROUP BY ALL
), candidates AS (
    SELECT
        user_id, sku_id, 8 AS cate,
        min(brand) FILTER (events.cate = 8) AS brand,
        coalesce(sum(exp(-age)) FILTER (action_type = 1), 0) AS decay_browse,
        coalesce(sum(exp(-age)) FILTER (action_type = 2), 0) AS decay_cart,
        coalesce(sum(exp(-age)) FILTER (action_type = 3), 0) AS decay_uncart,
        coalesce(sum(exp(-age)) FILTER (action_type = 4), 0) AS decay_order,
        coalesce(sum(exp(-age)) FILTER (action_type = 5), 0) AS decay_follow,
        coalesce(sum(exp(-age)) FILTER (action_type = 6), 0) AS decay_click
    FROM events
    WHERE attributed
    GROUP BY user_id, sku_id
    HAVING bool_or(events.cate = 8)
), user_ratios AS (
    SELECT
        user_id,
        if(cnt_browse = 0, sign(cnt_order), cnt_order / cnt_browse) AS user_ratio_order_browse,
        if(cnt_cart = 0, sign(cnt_order), cnt_order / cnt_cart) AS user_ratio_order_cart,
        if(cnt_cart = 0, sign(cnt_uncart), cnt_uncart / cnt_cart) AS user_ratio_uncart_cart,
        if(cnt_follow = 0, sign(cnt_order), cnt_order / cnt_follow) AS user_ratio_order_follow,
        if(cnt_click = 0, sign(cnt_order), cnt_order / cnt_click) AS user_ratio_order_click,
        round(ln(1 + cnt_order) - ln(1 + cnt_browse), 2) + 0.0 AS user_logratio_order_browse,
        round(ln(1 + cnt_order) - ln(1 + cnt_cart), 2) + 0.0 AS user_logratio_order_cart,
        round(ln(1 + cnt_order) - ln(1 + cnt_follow), 2) + 0.0 AS user_logratio_order_follow,
        round(ln(1 + cnt_order) - ln(1 + cnt_click), 2) + 0.0 AS user_logratio_order_click,
        round(ln(1 + cnt_uncart) - ln(1 + cnt_cart), 2) + 0.0 AS user_logratio_uncart_cart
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
), product_ratios AS (
    SELECT
        sku_id,
        if(cnt_browse = 0, sign(cnt_order), cnt_order / cnt_browse) AS product_ratio_order_browse,
        if(cnt_cart = 0, sign(cnt_order), cnt_order / cnt_cart) AS product_ratio_order_cart,
        if(cnt_uncart = 0, sign(cnt_order), cnt_order / cnt_uncart) AS product_ratio_order_uncart,
        if(cnt_follow = 0, sign(cnt_order), cnt_order / cnt_follow) AS product_ratio_order_follow,
        if(cnt_click = 0, sign(cnt_order), cnt_order / cnt_click) AS product_ratio_order_click,
        round(ln(1 + cnt_order) - ln(1 + cnt_browse), 2) + 0.0 AS product_logratio_order_browse,
        round(ln(1 + cnt_order) - ln(1 + cnt_cart), 2) + 0.0 AS product_logratio_order_cart,
        round(ln(1 + cnt_order) - ln(1 + cnt_follow), 2) + 0.0 AS product_logratio_order_follow,
        round(ln(1 + cnt_order) - ln(1 + cnt_click), 2) + 0.0 AS product_logratio_order_click,
        round(ln(1 + cnt_uncart) - ln(1 + cnt_cart), 2) + 0.0 AS product_logratio_uncart_cart
    FROM (
        SELECT
            sku_id,
            count(*) FILTER (action_type = 1) AS cnt_browse,
            count(*) FILTER (action_type = 2) AS cnt_cart,
            count(*) FILTER (action_type = 3) AS cnt_uncart,
            count(*) FILTER (action_type = 4) AS cnt_order,
            count(*) FILTER (action_type = 5) AS cnt_follow,
            count(*) FILTER (action_type = 6) AS cnt_click
        FROM actions
        WHERE action_time >= DATE '2016-02-01' AND action_time < DATE '2016-04-16'
        GROUP BY sku_id
    )
), popularity AS (
    SELECT
        sku_id,
        count(*) AS product_events,
        sum(CASE action_type WHEN 1 THEN 0.1 WHEN 2 THEN 0.6 WHEN 4 THEN 1 WHEN 5 THEN 0.3
            WHEN 6 THEN 0.1 ELSE 0 END)::DOUBLE AS product_trend
    FROM actions
    WHERE action_time >= DATE '2016-04-16' - 7 AND action_time < DATE '2016-04-16'
    GROUP BY sku_id
), reviews AS (
    SELECT
        sku_id,
        arg_max(comment_num, dt) FILTER (comment_num IS NOT NULL) AS comment_num,
        arg_max(has_bad, dt) FILTER (has_bad IS NOT NULL) AS has_bad,
        arg_max(bad_rate, dt) FILTER (bad_rate IS NOT NULL) AS bad_rate
    FROM sku_comments
    WHERE dt < DATE '2016-04-16'
    GROUP BY sku_id
), accounts AS (
    SELECT
        user_id, sex, user_lv_cd,
        coalesce(list_position(
            ['-1', '15岁以下', '16-25岁', '26-35岁', '36-45岁', '46-55岁', '56岁以上'], age
        ) - 1, -1) AS band
    FROM users
)
SELECT
    candidates.*, rank_in_user, rank_in_item, cnt,
    flatten([
        [(v IS NOT DISTINCT FROM band)::INT FOR v IN [-1, 0, 1, 2, 3, 4, 5, 6]],
        [(v IS NOT DISTINCT FROM sex)::INT FOR v IN [0, 1, 2]],
        [(v IS NOT DISTINCT FROM user_lv_cd)::INT FOR v IN [1, 2, 3, 4, 5]],
        [(v IS NOT DISTINCT FROM a1)::INT FOR v IN [-1, 1, 2, 3]],
        [(v IS NOT DISTINCT FROM a2)::INT FOR v IN [-1, 1, 2]],
        [(v IS NOT DISTINCT FROM a3)::INT FOR v IN [-1, 1, 2]],
        [(v IS NOT DISTINCT FROM comment_num)::INT FOR v IN [0, 1, 2, 3, 4]]
    ]) AS one_hot,
    coalesce(products.cate, 0) AS product_cate,
    coalesce(products.brand, 0) AS product_brand,
    coalesce(has_bad, 0) AS has_bad,
    coalesce(bad_rate, 0) AS bad_rate,
    user_ratios.* EXCLUDE (user_id),
    product_ratios.* EXCLUDE (sku_id),
    product_events, product_trend
FROM candidates
JOIN lists USING (user_id, sku_id)
JOIN user_ratios USING (user_id)
JOIN product_ratios USING (sku_id)
JOIN popularity USING (sku_id)
LEFT JOIN accounts USING (user_id)
LEFT JOIN products USING (sku_id)
LEFT JOIN reviews USING (sku_id)
