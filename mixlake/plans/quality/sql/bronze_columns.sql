SELECT 'raw_pedidos' AS table_name, column_name, column_type FROM (DESCRIBE raw_pedidos)
UNION ALL
SELECT 'raw_despachos', column_name, column_type FROM (DESCRIBE raw_despachos)
UNION ALL
SELECT 'raw_clientes', column_name, column_type FROM (DESCRIBE raw_clientes)
