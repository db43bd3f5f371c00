WITH legs AS (
    SELECT order_code, truck_code, plant_name, order_date, start_time, on_job_time, at_plant_time, file_date,
           ifnull(tiempo_a_obra, 0) AS outward, ifnull(tiempo_espera, 0) AS wait, ifnull(tiempo_vaciado, 0) AS pour,
           ifnull(tiempo_salida, 0) AS leave, ifnull(tiempo_a_planta, 0) AS back, ifnull(delv_qty, 0) AS qty,
           outward + wait + pour + leave + back AS total
    FROM raw_despachos
    WHERE COLUMNS(['start_time', 'order_code', 'truck_code', 'plant_name']) IS NOT NULL
)
SELECT order_code || '_' || truck_code || '_' || strftime(start_time, '%Y%m%d%H%M') AS despacho_id,
       order_code, truck_code, plant_name, order_date::DATE AS fecha_despacho, start_time, on_job_time, at_plant_time,
       outward AS tiempo_a_obra, wait AS tiempo_espera, pour AS tiempo_vaciado, leave AS tiempo_salida,
       back AS tiempo_a_planta, total AS tiempo_ciclo_total, pour AS tiempo_productivo,
       outward + back AS tiempo_transporte, wait + leave AS tiempo_no_productivo,
       if(total > 0, round((100 * pour / total)::DECIMAL(38, 9), 2), 0)::DOUBLE AS eficiencia_ciclo,
       CASE WHEN total <= 120 THEN 'Rápido' WHEN total <= 180 THEN 'Normal' WHEN total <= 240 THEN 'Lento'
            ELSE 'Muy Lento' END AS categoria_ciclo,
       (outward + back) / 2 AS distancia_estimada,
       if(outward + back > 0, 30, 0)::DOUBLE AS velocidad_promedio,
       qty AS delv_qty, if(total > 0, qty / total, 0) AS productividad, file_date
FROM legs
