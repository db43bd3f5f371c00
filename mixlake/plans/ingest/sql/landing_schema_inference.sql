WITH files AS (
    FROM ${landed_files} WHERE folder IN ('clientes', 'inventario')
), named AS (
    SELECT DISTINCT folder, unnest(header) AS column_name FROM files
)
SELECT folder, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN bool_and(is_whole AND try_cast(text AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_number) THEN 'double'
            WHEN bool_and(is_time) THEN 'timestamp'
            WHEN bool_and(text IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS inferred_type,
       count(text) AS filled_values,
       (SELECT count(*) FROM landing_lines JOIN files USING (file_id) WHERE files.folder = named.folder) - count(text)
           AS empty_values
FROM named
LEFT JOIN (FROM ${landed_fields} WHERE text IS NOT NULL) USING (folder, column_name)
GROUP BY folder, column_name
