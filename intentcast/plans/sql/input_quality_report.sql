-- The failing rows of every check, one check at a time.
SELECT * FROM (
    SELECT 'actions', 'null_user',
        count(*) FILTER (user_id IS NULL),
        count(*) FROM actions
    UNION ALL
    SELECT 'actions', 'null_cate_or_brand',
        count(*) FILTER (cate IS NULL OR brand IS NULL),
        count(*) FROM actions
    UNION ALL
    SELECT 'actions', 'unknown_type',
        count(*) FILTER (action_type NOT BETWEEN 1 AND 6),
        count(*) FROM actions
    UNION ALL
    SELECT 'actions', 'repeated',
        count(*)
            - count(DISTINCT (user_id, sku_id, action_time, model_id, action_type, cate, brand)),
        count(*) FROM actions
    UNION ALL
    SELECT 'actions', 'late',
        count(*) FILTER (log_date > action_time::DATE),
        count(*) FROM actions
    UNION ALL
    SELECT 'actions', 'unknown_user',
        count(*) FILTER (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)),
        count(*) FROM actions
    UNION ALL
    SELECT 'actions', 'unknown_sku',
        count(*) FILTER (sku_id NOT IN (SELECT sku_id FROM products)),
        count(*) FROM actions
    UNION ALL
    SELECT 'actions', 'before_registration',
        count(*) FILTER (action_time < user_reg_tm),
        count(*) FROM actions LEFT JOIN users USING (user_id)
    UNION ALL
    SELECT 'users', 'unknown_age',
        count(*) FILTER (coalesce(list_position(
            ['-1', '15岁以下', '16-25岁', '26-35岁', '36-45岁', '46-55岁', '56岁以上'], age
        ) - 1, -1) = -1),
        count(*) FROM users
    UNION ALL
    SELECT 'users', 'null_registration',
        count(*) FILTER (user_reg_tm IS NULL),
        count(*) FROM users
    UNION ALL
    SELECT 'products', 'null_attribute',
        count(*) FILTER (a1 IS NULL OR a2 IS NULL OR a3 IS NULL),
        count(*) FROM products
    UNION ALL
    SELECT 'sku_comments', 'repeated',
        count(*) - count(DISTINCT (dt, sku_id)),
        count(*) FROM sku_comments
    UNION ALL
    SELECT 'sku_comments', 'null_value',
        count(*) FILTER (comment_num IS NULL OR has_bad IS NULL OR bad_rate IS NULL),
        count(*) FROM sku_comments
    UNION ALL
    SELECT 'sku_comments', 'unknown_sku',
        count(*) FILTER (sku_id NOT IN (SELECT sku_id FROM products)),
        count(*) FROM sku_comments
) AS report(table_name, check_name, bad_rows, total_rows)
