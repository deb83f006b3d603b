-- The catalogue after the export has been applied.
WITH lines AS (
    SELECT file_name, line_no, string_split(regexp_replace(raw_line, '\r$', ''), ',') AS cells
    FROM product_lines
), texts AS (
    SELECT
        file_name, line.line_no, len(line.cells) = len(header.cells) AS is_whole,
        nullif(nullif(line.cells[list_position(header.cells, 'sku_id')], ''), 'NULL')
            AS sku_id_text,
        nullif(nullif(line.cells[list_position(header.cells, 'a1')], ''), 'NULL')
            AS a1_text,
        nullif(nullif(line.cells[list_position(header.cells, 'a2')], ''), 'NULL')
            AS a2_text,
        nullif(nullif(line.cells[list_position(header.cells, 'a3')], ''), 'NULL')
            AS a3_text,
        nullif(nullif(line.cells[list_position(header.cells, 'cate')], ''), 'NULL')
            AS cate_text,
        nullif(nullif(line.cells[list_position(header.cells, 'brand')], ''), 'NULL')
            AS brand_text
    FROM lines AS line JOIN lines AS header USING (file_name)
    WHERE header.line_no = 1 AND line.line_no > 1 AND line.cells != ['']
), typed AS (
    SELECT
        *,
        if(regexp_full_match(sku_id_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(sku_id_text, '.', 1) AS BIGINT), NULL) AS sku_id,
        if(regexp_full_match(a1_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(a1_text, '.', 1) AS INT), NULL) AS a1,
        if(regexp_full_match(a2_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(a2_text, '.', 1) AS INT), NULL) AS a2,
        if(regexp_full_match(a3_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(a3_text, '.', 1) AS INT), NULL) AS a3,
        if(regexp_full_match(cate_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(cate_text, '.', 1) AS INT), NULL) AS cate,
        if(regexp_full_match(brand_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(brand_text, '.', 1) AS BIGINT), NULL) AS brand
    FROM texts
), parsed AS (
    SELECT
        *,
        CASE
            WHEN NOT is_whole THEN 'field_count'
            WHEN (sku_id IS NULL AND sku_id_text IS NOT NULL)
                OR (a1 IS NULL AND a1_text IS NOT NULL)
                OR (a2 IS NULL AND a2_text IS NOT NULL)
                OR (a3 IS NULL AND a3_text IS NOT NULL)
                OR (cate IS NULL AND cate_text IS NOT NULL)
                OR (brand IS NULL AND brand_text IS NOT NULL) THEN 'bad_value'
            WHEN sku_id IS NULL THEN 'missing_value'
            ELSE 'ok'
        END AS status
    FROM typed
), delivered AS (
    SELECT sku_id, a1, a2, a3, cate, brand
    FROM parsed
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY file_name DESC, line_no DESC) = 1
), changed AS (
    FROM delivered EXCEPT FROM products
)
SELECT *, if(sku_id IN (SELECT sku_id FROM products), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM products ANTI JOIN changed USING (sku_id)
