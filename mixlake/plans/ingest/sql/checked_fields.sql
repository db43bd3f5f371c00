WITH declared AS (
    SELECT table_name[5:] AS folder, column_name, column_type
    FROM ${bronze_columns}
    WHERE column_name NOT IN ('file_date', 'source_file_path', 'inserted_at')
    UNION ALL
    SELECT 'inventario', column_name, column_type FROM (DESCRIBE inventario)
)
SELECT folder, file_path, line_id, column_name, column_type, text,
       CASE column_type WHEN 'VARCHAR' THEN true
            WHEN 'INTEGER' THEN is_whole AND try_cast(text AS INTEGER) IS NOT NULL
            WHEN 'BIGINT' THEN is_whole AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN 'DECIMAL(10,2)' THEN is_number AND try_cast(text AS DECIMAL(10, 2)) IS NOT NULL
            WHEN 'DECIMAL(12,2)' THEN is_number AND try_cast(text AS DECIMAL(12, 2)) IS NOT NULL
            WHEN 'DECIMAL(12,8)' THEN is_number AND try_cast(text AS DECIMAL(12, 8)) IS NOT NULL
            WHEN 'DOUBLE' THEN is_number
            WHEN 'TIMESTAMP' THEN is_time
            WHEN 'BOOLEAN' THEN text IN ('Y', 'N', 'true', 'false') END OR text IS NULL AS fits
FROM ${landed_fields}
LEFT JOIN declared USING (folder, column_name)
