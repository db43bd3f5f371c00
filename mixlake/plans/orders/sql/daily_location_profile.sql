WITH days AS (FROM ${orders_daily}), spread AS (
    SELECT cust_code, fecha_pedido, count(DISTINCT zona_geografica_obra) AS z, count(DISTINCT cuadrante_obra) AS q
    FROM days
    GROUP BY ALL
)
SELECT cust_code, no_cli, fecha_pedido, zona_geografica_obra, cuadrante_obra, anillo_distancia_obra,
       densidad_urbana_obra, file_date, perfil_cliente_por_zona, perfil_cliente_por_distancia, zonas_diferentes_dia,
       cuadrantes_diferentes_dia, patron_concentracion_geografica,
       CASE WHEN greatest(z, q) = 1 THEN 'CONCENTRADO_ZONA_UNICA'
            WHEN greatest(z, q) = 2 THEN 'CONCENTRADO_ZONAS_CERCANAS'
            WHEN z <= 3 AND q <= 4 THEN 'DISTRIBUIDO_ZONAS_MULTIPLES'
            ELSE 'DISPERSO_ZONAS_AMPLIAS' END AS patron_dia_cliente
FROM days
JOIN spread USING (cust_code, fecha_pedido)
