-- The codes that each categorical field takes.
WITH codes(field, code) AS (
    SELECT 'age', coalesce(list_position(
        ['-1', '15岁以下', '16-25岁', '26-35岁', '36-45岁', '46-55岁', '56岁以上'], age
    ) - 1, -1) FROM users
    UNION ALL SELECT 'sex', sex FROM users
    UNION ALL SELECT 'user_lv_cd', user_lv_cd FROM users
    UNION ALL SELECT 'a1', a1 FROM products
    UNION ALL SELECT 'a2', a2 FROM products
    UNION ALL SELECT 'a3', a3 FROM products
    UNION ALL SELECT 'comment_num', arg_max(comment_num, dt) FILTER (comment_num IS NOT NULL)
    FROM sku_comments GROUP BY sku_id
)
SELECT
    field, code,
    (row_number() OVER (PARTITION BY field ORDER BY code) - 1)::INT AS slot,
    field || '_' || replace(code::VARCHAR, '-', 'm') AS column_name,
    count(*) AS n_rows
FROM codes
WHERE code IS NOT NULL
GROUP BY field, code
