-- Every delivered event line with its status and values.
WITH lines AS (
    SELECT file_name, line_no, string_split(regexp_replace(raw_line, '\r$', ''), ',') AS cells
    FROM action_lines
), texts AS (
    SELECT
        file_name, line.line_no, len(line.cells) = len(header.cells) AS is_whole,
        nullif(nullif(line.cells[list_position(header.cells, 'user_id')], ''), 'NULL')
            AS user_id_text,
        nullif(nullif(line.cells[list_position(header.cells, 'sku_id')], ''), 'NULL')
            AS sku_id_text,
        nullif(nullif(line.cells[list_position(header.cells, 'time')], ''), 'NULL')
            AS action_time_text,
        nullif(nullif(line.cells[list_position(header.cells, 'model_id')], ''), 'NULL')
            AS model_id_text,
        nullif(nullif(line.cells[list_position(header.cells, 'type')], ''), 'NULL')
            AS action_type_text,
        nullif(nullif(line.cells[list_position(header.cells, 'cate')], ''), 'NULL')
            AS cate_text,
        nullif(nullif(line.cells[list_position(header.cells, 'brand')], ''), 'NULL')
            AS brand_text
    FROM lines AS line JOIN lines AS header USING (file_name)
    WHERE header.line_no = 1 AND line.line_no > 1 AND line.cells != ['']
), typed AS (
    SELECT
        *,
        if(regexp_full_match(user_id_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(user_id_text, '.', 1) AS BIGINT), NULL) AS user_id,
        if(regexp_full_match(sku_id_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(sku_id_text, '.', 1) AS BIGINT), NULL) AS sku_id,
        if(regexp_full_match(action_time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'),
            try_cast(action_time_text AS TIMESTAMP), NULL) AS action_time,
        if(regexp_full_match(model_id_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(model_id_text, '.', 1) AS BIGINT), NULL) AS model_id,
        if(regexp_full_match(action_type_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(action_type_text, '.', 1) AS INT), NULL) AS action_type,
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
            WHEN (user_id IS NULL AND user_id_text IS NOT NULL)
                OR (sku_id IS NULL AND sku_id_text IS NOT NULL)
                OR (action_time IS NULL AND action_time_text IS NOT NULL)
                OR (model_id IS NULL AND model_id_text IS NOT NULL)
                OR (action_type IS NULL AND action_type_text IS NOT NULL)
                OR (cate IS NULL AND cate_text IS NOT NULL)
                OR (brand IS NULL AND brand_text IS NOT NULL) THEN 'bad_value'
            WHEN sku_id IS NULL OR action_time IS NULL OR action_type IS NULL THEN 'missing_value'
            ELSE 'ok'
        END AS status
    FROM typed
)
SELECT
    file_name, line_no, status,
    if(status = 'ok', user_id, NULL) AS user_id,
    if(status = 'ok', sku_id, NULL) AS sku_id,
    if(status = 'ok', action_time, NULL) AS action_time,
    if(status = 'ok', model_id, NULL) AS model_id,
    if(status = 'ok', action_type, NULL) AS action_type,
    if(status = 'ok', cate, NULL) AS cate,
    if(status = 'ok', brand, NULL) AS brand
FROM parsed
