-- Every product's attributes as 0/1 columns.
SELECT
    sku_id, cate, brand,
    (a1 IS NOT DISTINCT FROM -1)::INT AS a1_m1,
    (a1 IS NOT DISTINCT FROM 1)::INT AS a1_1,
    (a1 IS NOT DISTINCT FROM 2)::INT AS a1_2,
    (a1 IS NOT DISTINCT FROM 3)::INT AS a1_3,
    (a2 IS NOT DISTINCT FROM -1)::INT AS a2_m1,
    (a2 IS NOT DISTINCT FROM 1)::INT AS a2_1,
    (a2 IS NOT DISTINCT FROM 2)::INT AS a2_2,
    (a3 IS NOT DISTINCT FROM -1)::INT AS a3_m1,
    (a3 IS NOT DISTINCT FROM 1)::INT AS a3_1,
    (a3 IS NOT DISTINCT FROM 2)::INT AS a3_2
FROM products
