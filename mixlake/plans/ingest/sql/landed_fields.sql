-- One row per line and position that has a field or a header name.
WITH fields AS (
    SELECT folder, file_path, line_id, unnest(header) AS column_name,
           unnest(regexp_extract_all(',' || line_text, ',((?:"[^"]*")+|[^,]*)', 1)) AS field
    FROM landing_lines
    JOIN ${landed_files} USING (file_id)
)
SELECT * EXCLUDE (field), nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') AS text,
       regexp_full_match(text, '[-+]?\d+') AS is_whole,
       regexp_full_match(text, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?') AND isfinite(try_cast(text AS DOUBLE)) IS TRUE
           AS is_number,
       (strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text AND length(text) = 19) IS TRUE AS is_time
FROM fields
