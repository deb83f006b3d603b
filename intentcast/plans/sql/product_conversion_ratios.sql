-- Each product's conversion ratios over the history.
SELECT
    sku_id,
    if(cnt_browse = 0, sign(cnt_order), cnt_order / cnt_browse) AS ratio_order_browse,
    if(cnt_cart = 0, sign(cnt_order), cnt_order / cnt_cart) AS ratio_order_cart,
    if(cnt_uncart = 0, sign(cnt_order), cnt_order / cnt_uncart) AS ratio_order_uncart,
    if(cnt_follow = 0, sign(cnt_order), cnt_order / cnt_follow) AS ratio_order_follow,
    if(cnt_click = 0, sign(cnt_order), cnt_order / cnt_click) AS ratio_order_click,
    round(ln(1 + cnt_order) - ln(1 + cnt_browse), 2) + 0.0 AS logratio_order_browse,
    round(ln(1 + cnt_order) - ln(1 + cnt_cart), 2) + 0.0 AS logratio_order_cart,
    round(ln(1 + cnt_order) - ln(1 + cnt_follow), 2) + 0.0 AS logratio_order_follow,
    round(ln(1 + cnt_order) - ln(1 + cnt_click), 2) + 0.0 AS logratio_order_click,
    round(ln(1 + cnt_uncart) - ln(1 + cnt_cart), 2) + 0.0 AS logratio_uncart_cart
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
    WHERE action_time >= DATE '2016-02-01' AND action_time < DATE '2016-04-11'
    GROUP BY sku_id
)
