-- The products logged under several combinations of category and brand.
WITH seen AS (
    SELECT
        sku_id, cate, brand,
        count(*) AS n_events, min(action_time) AS first_time, max(action_time) AS last_time
    FROM actions
    WHERE cate IS NOT NULL AND brand IS NOT NULL
    GROUP BY ALL
)
SELECT seen.*, (seen.cate = products.cate AND seen.brand = products.brand) IS TRUE AS in_catalog
FROM seen LEFT JOIN products USING (sku_id)
WHERE sku_id IN (SELECT sku_id FROM seen GROUP BY sku_id HAVING count(*) > 1)
