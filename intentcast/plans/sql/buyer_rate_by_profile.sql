-- The share of buyers among active users, by profile field.
WITH actual AS (
    SELECT DISTINCT user_id, sku_id, 1 AS ordered
    FROM actions
    WHERE user_id IS NOT NULL AND action_type = 4
        AND action_time >= DATE '2016-04-09' AND action_time < DATE '2016-04-14'
), accounts AS (
    SELECT
        user_id, sex, user_lv_cd,
        coalesce(list_position(
            ['-1', '15岁以下', '16-25岁', '26-35岁', '36-45岁', '46-55岁', '56岁以上'], age
        ) - 1, -1) AS band,
        len([d FOR d IN [10, 30, 60, 120, 360] IF d <= DATE '2016-04-09' - user_reg_tm])::INT
            AS reg_time
    FROM users
    WHERE user_reg_tm <= DATE '2016-04-09'
), active AS (
    SELECT DISTINCT user_id
    FROM actions
    WHERE user_id IS NOT NULL
        AND action_time >= DATE '2016-04-02' AND action_time < DATE '2016-04-09'
), coded AS (
    SELECT
        unnest(['age', 'sex', 'user_lv_cd', 'reg_time']) AS field,
        unnest([band, sex, user_lv_cd, reg_time]) AS code,
        user_id IN (SELECT user_id FROM actual) AS buys
    FROM active LEFT JOIN accounts USING (user_id)
)
SELECT
    field, code,
    count(*) AS n_users,
    count(*) FILTER (buys) AS n_buyers,
    count(*) FILTER (buys) / count(*) AS buyer_rate
FROM coded
GROUP BY ALL
