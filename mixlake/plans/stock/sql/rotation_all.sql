WITH turned AS (
    SELECT cod_mes, producto_id, producto_nombre, stock, sum(cantidad) AS sold
    FROM inventario
    LEFT JOIN ventas USING (cod_mes, producto_id)
    GROUP BY ALL
)
SELECT cod_mes AS periodo, producto_id, producto_nombre, ifnull(sold, 0)::BIGINT AS total_ventas, stock AS stock_actual,
       if(stock > 0, round((sold / stock)::DECIMAL(38, 9), 2)::DOUBLE, NULL) AS rotacion,
       (rank() OVER (ORDER BY if(stock > 0, sold / stock, 0) DESC NULLS LAST))::INT AS ranking_rotacion
FROM turned
