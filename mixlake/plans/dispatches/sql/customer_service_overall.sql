WITH year AS (
    SELECT *, order_date >= ${report_date} - 30 AS is_recent,
           count(*) OVER (PARTITION BY cust_code, plant_name) AS plant_orders
    FROM ${order_otif}
    WHERE order_date >= ${report_date} - 365
)
SELECT cust_code, count(*) AS total_ordenes, count(DISTINCT plant_name) AS plantas_utilizadas,
       list(plant_name ORDER BY plant_orders DESC, plant_name NULLS FIRST)[1] AS planta_principal,
       round(avg(100 * is_on_time::INT)::DECIMAL(38, 9), 2)::DOUBLE AS tasa_puntualidad_pct,
       round(avg(100 * is_otif::INT)::DECIMAL(38, 9), 2)::DOUBLE AS tasa_otif_pct,
       CASE WHEN avg(100 * is_otif::INT) >= 95 THEN 'EXCELENTE' WHEN avg(100 * is_otif::INT) >= 85 THEN 'BUENO'
            WHEN avg(100 * is_otif::INT) >= 70 THEN 'REGULAR' ELSE 'NECESITA_MEJORA' END AS categoria_cliente,
       count(*) FILTER (is_recent) AS ordenes_30_dias,
       round((avg(100 * is_otif::INT) FILTER (is_recent))::DECIMAL(38, 9), 2)::DOUBLE AS tasa_otif_30_dias_pct
FROM year
GROUP BY cust_code
