SELECT line_id, column_name, file_path, line_number, text AS raw_value
FROM ${checked_fields}
JOIN (SELECT line_id, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_number FROM landing_lines)
    USING (line_id)
WHERE folder IN ('pedidos', 'despachos') AND NOT fits
