WITH segments AS (
    SELECT cust_code, first(segmento_principal ORDER BY prioridad_comercial, segmento_principal) AS segment
    FROM ${customer_segments}
    GROUP BY ALL
), labelled AS (
    SELECT *, ifnull(segment, 'Sin Cliente') AS segmento_principal, strftime(order_date, '%Y-%m') AS periodo_mes
    FROM ${order_otif}
    LEFT JOIN segments USING (cust_code)
)
SELECT grouping(segmento_principal, plant_name, periodo_mes)::INT AS total_level, segmento_principal, plant_name,
       periodo_mes, count(*) AS total_ordenes, count(*) FILTER (is_on_time) AS ordenes_puntuales,
       count(*) FILTER (is_otif) AS ordenes_perfectas,
       round((100 * ordenes_perfectas / total_ordenes)::DECIMAL(38, 9), 2)::DOUBLE AS tasa_otif_pct,
       ifnull(sum(delv_qty), 0) AS volumen_entregado
FROM labelled
GROUP BY CUBE (segmento_principal, plant_name, periodo_mes)
HAVING count(*) > 0
