-- The snapshot history after the delivery has been merged.
WITH lines AS (
    SELECT file_name, line_no, string_split(regexp_replace(raw_line, '\r$', ''), ',') AS cells
    FROM comment_lines
), texts AS (
    SELECT
        file_name, line.line_no, len(line.cells) = len(header.cells) AS is_whole,
        nullif(nullif(line.cells[list_position(header.cells, 'dt')], ''), 'NULL')
            AS dt_text,
        nullif(nullif(line.cells[list_position(header.cells, 'sku_id')], ''), 'NULL')
            AS sku_id_text,
        nullif(nullif(line.cells[list_position(header.cells, 'comment_num')], ''), 'NULL')
            AS comment_num_text,
        nullif(nullif(line.cells[list_position(header.cells, 'has_bad')], ''), 'NULL')
            AS has_bad_text,
        nullif(nullif(line.cells[list_position(header.cells, 'bad_rate')], ''), 'NULL')
            AS bad_rate_text
    FROM lines AS line JOIN lines AS header USING (file_name)
    WHERE header.line_no = 1 AND line.line_no > 1 AND line.cells != ['']
), typed AS (
    SELECT
        *,
        if(regexp_full_match(dt_text, '\d{4}-\d\d-\d\d'),
            try_cast(dt_text AS DATE), NULL) AS dt,
        if(regexp_full_match(sku_id_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(sku_id_text, '.', 1) AS BIGINT), NULL) AS sku_id,
        if(regexp_full_match(comment_num_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(comment_num_text, '.', 1) AS INT), NULL) AS comment_num,
        if(regexp_full_match(has_bad_text, '-?[0-9]+(\.0)?'),
            try_cast(split_part(has_bad_text, '.', 1) AS INT), NULL) AS has_bad,
        if(regexp_full_match(bad_rate_text, '[0-9]+(\.[0-9]+)?'),
            try_cast(bad_rate_text AS DOUBLE), NULL) AS bad_rate
    FROM texts
), parsed AS (
    SELECT
        *,
        CASE
            WHEN NOT is_whole THEN 'field_count'
            WHEN (dt IS NULL AND dt_text IS NOT NULL)
                OR (sku_id IS NULL AND sku_id_text IS NOT NULL)
                OR (comment_num IS NULL AND comment_num_text IS NOT NULL)
                OR (has_bad IS NULL AND has_bad_text IS NOT NULL)
                OR (bad_rate IS NULL AND bad_rate_text IS NOT NULL) THEN 'bad_value'
            WHEN dt IS NULL OR sku_id IS NULL THEN 'missing_value'
            ELSE 'ok'
        END AS status
    FROM typed
), delivered AS (
    SELECT dt, sku_id, comment_num, has_bad, bad_rate
    FROM parsed
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY dt, sku_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'delivery' AS origin FROM delivered
UNION ALL
SELECT DISTINCT *, 'history' FROM sku_comments ANTI JOIN delivered USING (dt, sku_id)
