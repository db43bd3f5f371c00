WITH trips AS (
    SELECT *, tiempo_a_obra + tiempo_espera + tiempo_vaciado + tiempo_a_planta AS four_legs,
           delv_qty >= 0.95 * order_qty
               AND date_trunc('second', on_job_time) <= date_trunc('second', start_time) + INTERVAL 30 MINUTE AS good
    FROM raw_despachos
    WHERE plant_code IS NOT NULL
)
SELECT plant_code, plant_name, plant_latitud, plant_longitud, order_date::DATE AS fecha_analisis,
       count(*) AS total_despachos, count(DISTINCT order_code) AS total_ordenes,
       count(DISTINCT cust_code) AS total_clientes, sum(delv_qty) AS volumen_total, avg(delv_qty) AS volumen_promedio,
       avg(four_legs) AS tiempo_ciclo_promedio, avg(tiempo_a_obra) AS tiempo_a_obra_promedio,
       avg(tiempo_espera) AS tiempo_espera_promedio, avg(tiempo_vaciado) AS tiempo_vaciado_promedio,
       avg(tiempo_a_planta) AS tiempo_regreso_promedio, 100 * avg(four_legs) / 480 AS utilizacion_camiones,
       count(*) FILTER (good) AS despachos_otif, 100 * count(*) FILTER (good) / count(*) AS tasa_otif,
       count(DISTINCT prod_code) AS productos_despachados, file_date
FROM trips
GROUP BY ALL
