-- Every value of the three bronze tables as text, with its table and column.
SELECT 'raw_pedidos' AS table_name, *
FROM (SELECT COLUMNS(*)::TEXT FROM raw_pedidos) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_despachos', *
FROM (SELECT COLUMNS(*)::TEXT FROM raw_despachos) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_clientes', *
FROM (SELECT COLUMNS(*)::TEXT FROM raw_clientes) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
