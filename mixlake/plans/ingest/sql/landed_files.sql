SELECT file_id, file_path, split_part(file_path, '/', 1) AS folder,
       ifnull(string_split(replace(header_text, 'tamaño_de_carga', 'tamano_de_carga'), ','), []) AS header
FROM landing_files
WHERE folder IN ('clientes', 'inventario')
   OR regexp_full_match(file_path, '(pedidos/pedidos|despachos/despachos)_.*\.csv')
