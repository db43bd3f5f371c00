WITH trips AS (
    SELECT *, order_date::DATE AS day, ifnull(delv_qty, 0) AS qty,
           ifnull(tiempo_a_obra, 0) AS outward, ifnull(tiempo_espera, 0) AS wait, ifnull(tiempo_vaciado, 0) AS pour,
           ifnull(tiempo_salida, 0) AS leave, ifnull(tiempo_a_planta, 0) AS back,
           outward + wait + pour + leave + back AS total
    FROM raw_despachos
    WHERE COLUMNS(['plant_code', 'plant_name', 'order_date', 'start_time']) IS NOT NULL
)
SELECT plant_code, plant_name, ifnull(trips.plant_latitud, 0) AS plant_latitud,
       ifnull(trips.plant_longitud, 0) AS plant_longitud, day AS fecha_analisis,
       date_trunc('month', day)::TIMESTAMP AS periodo_mes, year(day)::INT AS ano, month(day)::INT AS mes,
       (dayofweek(day) + 1)::INT AS dia_semana_mas_frecuente, count(*) AS total_despachos,
       count(DISTINCT order_code) AS total_ordenes_unicas, count(DISTINCT truck_code) AS total_camiones_utilizados,
       count(DISTINCT cust_code) AS total_clientes_atendidos, count(DISTINCT co_obr) AS total_obras_atendidas,
       sum(qty) AS volumen_total_entregado, avg(qty) AS volumen_promedio_por_despacho, min(qty) AS volumen_minimo,
       max(qty) AS volumen_maximo, stddev_samp(qty) AS volumen_desviacion_estandar,
       avg(qty) - (SELECT ifnull(sum(delv_qty), 0) / count(*) FROM raw_despachos)
           AS diferencia_volumen_vs_promedio_general,
       round(avg(hour(start_time))::DECIMAL(38, 9), 1)::DOUBLE AS hora_promedio_inicio,
       min(hour(start_time))::INT AS hora_inicio_mas_temprana, max(hour(start_time))::INT AS hora_inicio_mas_tardia,
       if(count(*) >= 100, 'Alto Volumen', if(count(*) >= 50, 'Volumen Medio', 'Bajo Volumen'))
           AS clasificacion_volumen,
       min(file_date) AS fecha_primer_registro, max(file_date) AS fecha_ultimo_registro,
       count(DISTINCT file_date) AS dias_con_actividad,
       avg(outward) AS tiempo_promedio_a_obra, avg(wait) AS tiempo_promedio_espera,
       avg(pour) AS tiempo_promedio_vaciado, avg(leave) AS tiempo_promedio_salida,
       avg(back) AS tiempo_promedio_a_planta, avg(total) AS tiempo_promedio_ciclo_total,
       min(total) AS tiempo_minimo_ciclo, max(total) AS tiempo_maximo_ciclo,
       avg(outward + back) AS tiempo_promedio_transporte, avg(wait + leave) AS tiempo_promedio_no_productivo,
       avg(pour) AS tiempo_promedio_productivo, avg(outward + back) / 2 AS distancia_promedio_estimada,
       if(sum(total) > 0, round((100 * sum(pour) / sum(total))::DECIMAL(38, 9), 2), 0)::DOUBLE
           AS eficiencia_promedio_ciclo,
       if(sum(total) > 0, round((sum(qty) / sum(total))::DECIMAL(38, 12), 4), 0)::DOUBLE AS productividad_promedio,
       round(avg(100 * (total <= 120)::INT)::DECIMAL(38, 9), 2)::DOUBLE AS porcentaje_despachos_rapidos,
       round(avg(100 * (total BETWEEN 121 AND 180)::INT)::DECIMAL(38, 9), 2)::DOUBLE AS porcentaje_despachos_normales,
       round(avg(100 * (total BETWEEN 181 AND 240)::INT)::DECIMAL(38, 9), 2)::DOUBLE AS porcentaje_despachos_lentos,
       round(avg(100 * (total > 240)::INT)::DECIMAL(38, 9), 2)::DOUBLE AS porcentaje_despachos_muy_lentos,
       if(sum(total - 150) <= 0, 'Planta Eficiente', if(sum(total - 200) <= 0, 'Planta Normal', 'Planta a Mejorar'))
           AS clasificacion_eficiencia
FROM trips
GROUP BY plant_code, plant_name, trips.plant_latitud, trips.plant_longitud, day
