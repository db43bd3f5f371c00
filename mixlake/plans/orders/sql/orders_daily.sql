WITH lines AS (
    SELECT *, ifnull(order_qty, 0) AS asked, ifnull(delv_qty, 0) AS got, if(asked > 0, 100 * got / asked, 0) AS pct,
           ifnull(promedio_tiempo_a_obra, 0) AS leg1, ifnull(promedio_tiempo_espera, 0) AS leg2,
           ifnull(promedio_tiempo_vaciado, 0) AS leg3, ifnull(promedio_tiempo_salida, 0) AS leg4,
           ifnull(promedio_tiempo_a_planta, 0) AS leg5
    FROM ${placed_orders}
    WHERE cust_code IS NOT NULL AND order_date IS NOT NULL
), days AS (
    SELECT cust_code, no_cli, order_date::DATE AS day, zona_geografica_obra AS zone, cuadrante_obra AS quadrant,
           anillo_distancia_obra AS ring, densidad_urbana_obra AS density, file_date,
           count(*) AS n, count(DISTINCT order_code) AS orders, count(DISTINCT co_obr) AS sites,
           count(DISTINCT prod_code) AS mixes, count(DISTINCT proj_code) AS projects,
           sum(asked) AS ordered, sum(got) AS delivered, avg(pct)::DECIMAL(38, 9) AS fulfilment,
           count(*) FILTER (pct::DECIMAL(38, 10) >= 100) AS whole,
           count(*) FILTER (pct::DECIMAL(38, 10) >= 95) AS nearly,
           count(*) FILTER (pct::DECIMAL(38, 10) < 80) AS short, count(*) FILTER (got = 0) AS undelivered,
           avg(leg1) AS outward, avg(leg2) AS wait, avg(leg3) AS pour, avg(leg4) AS leave, avg(leg5) AS back,
           avg(leg1 + leg2 + leg3 + leg4 + leg5) AS total, avg(frecuencia) AS spacing,
           min(frecuencia) AS least_spacing, max(frecuencia) AS most_spacing,
           string_agg(DISTINCT short_prod_descr, ', ' ORDER BY short_prod_descr) AS mix_list,
           string_agg(DISTINCT tamano_de_carga::TEXT, ', ' ORDER BY tamano_de_carga::TEXT) AS size_list,
           string_agg(DISTINCT elemento, ', ' ORDER BY elemento) AS element_list,
           string_agg(DISTINCT proj_code::TEXT, ', ' ORDER BY proj_code::TEXT) AS project_list,
           avg(y) AS mid_y, avg(x) AS mid_x, min(y) AS y0, max(y) AS y1, min(x) AS x0, max(x) AS x1,
           ifnull(stddev_samp(y), 0)::DECIMAL(38, 12) AS sd_y, ifnull(stddev_samp(x), 0)::DECIMAL(38, 12) AS sd_x
    FROM lines
    GROUP BY ALL
), measured AS (
    SELECT *, 111 * (y1 - y0)::DOUBLE AS h, 111 * (x1 - x0)::DOUBLE * cos(radians((y0 + y1) / 2)) AS w,
           ifnull(round((h * w)::DECIMAL(38, 9), 2), 0) AS area,
           ifnull(round(sqrt(h * h + w * w)::DECIMAL(38, 9), 2), 0) AS diagonal,
           if(total > 0, round((100 * pour / total)::DECIMAL(38, 9), 2), 0) AS efficiency
    FROM days
)
SELECT cust_code, no_cli, day AS fecha_pedido, zone AS zona_geografica_obra, quadrant AS cuadrante_obra,
       ring AS anillo_distancia_obra, density AS densidad_urbana_obra, file_date,

       date_trunc('month', day)::TIMESTAMP AS mes_pedido, date_trunc('quarter', day)::TIMESTAMP AS trimestre_pedido,
       year(day)::INT AS ano_pedido,
       ['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'][dayofweek(day) + 1]
           AS dia_semana_nombre,
       n AS total_pedidos_dia, orders AS ordenes_unicas_dia, sites AS obras_dia, mixes AS productos_diferentes_dia,
       projects AS proyectos_diferentes_dia, ordered AS volumen_pedido_dia, delivered AS volumen_entregado_dia,
       round((ordered / n)::DECIMAL(38, 9), 2)::DOUBLE AS volumen_promedio_pedido,
       round((delivered / n)::DECIMAL(38, 9), 2)::DOUBLE AS volumen_promedio_entregado,
       CASE WHEN n >= 10 THEN 'DIA_INTENSIVO' WHEN n >= 5 THEN 'DIA_ALTO' WHEN n >= 3 THEN 'DIA_MODERADO'
            WHEN n >= 2 THEN 'DIA_BAJO' ELSE 'DIA_MINIMAL' END AS intensidad_dia,
       CASE WHEN ordered >= 1000 THEN 'VOLUMEN_ALTO' WHEN ordered >= 500 THEN 'VOLUMEN_MEDIO'
            WHEN ordered >= 100 THEN 'VOLUMEN_BAJO' ELSE 'VOLUMEN_MINIMAL' END AS categoria_volumen_dia,
       CASE WHEN mixes >= 5 THEN 'ALTA_DIVERSIDAD_PRODUCTOS' WHEN mixes >= 3 THEN 'MEDIA_DIVERSIDAD_PRODUCTOS'
            WHEN mixes >= 2 THEN 'BAJA_DIVERSIDAD_PRODUCTOS' ELSE 'SIN_DIVERSIDAD_PRODUCTOS'
       END AS diversidad_productos,

       round(fulfilment, 2)::DOUBLE AS cumplimiento_promedio_dia, whole AS pedidos_cumplidos_completos,
       nearly AS pedidos_casi_completos, short AS pedidos_con_faltante, undelivered AS pedidos_no_entregados,
       round((100 * whole / n)::DECIMAL(38, 9), 2)::DOUBLE AS tasa_cumplimiento_completo_pct,
       if(ordered > 0, round((100 * delivered / ordered)::DECIMAL(38, 9), 2), 0)::DOUBLE AS eficiencia_entrega_pct,
       CASE WHEN fulfilment >= 98 AND n >= 3 THEN 'PERFORMANCE_EXCELENTE'
            WHEN fulfilment >= 90 AND n >= 2 THEN 'PERFORMANCE_BUENA' WHEN fulfilment >= 80 THEN 'PERFORMANCE_REGULAR'
            WHEN fulfilment >= 60 THEN 'PERFORMANCE_DEFICIENTE' ELSE 'PERFORMANCE_CRITICA'
       END AS categoria_performance,

       round(outward::DECIMAL(38, 9), 1)::DOUBLE AS tiempo_obra_promedio,
       round(wait::DECIMAL(38, 9), 1)::DOUBLE AS tiempo_espera_promedio,
       round(pour::DECIMAL(38, 9), 1)::DOUBLE AS tiempo_vaciado_promedio,
       round(leave::DECIMAL(38, 9), 1)::DOUBLE AS tiempo_salida_promedio,
       round(back::DECIMAL(38, 9), 1)::DOUBLE AS tiempo_retorno_promedio,
       round(total::DECIMAL(38, 9), 1)::DOUBLE AS ciclo_total_promedio,
       efficiency::DOUBLE AS eficiencia_ciclo_promedio_pct,
       round(spacing::DECIMAL(38, 9), 1)::DOUBLE AS frecuencia_promedio_dia,
       least_spacing AS frecuencia_minima, most_spacing AS frecuencia_maxima,

       ifnull(mix_list, '')[:200] AS muestra_productos_utilizados, ifnull(size_list, '') AS tamanos_carga_utilizados,
       ifnull(element_list, '') AS elementos_utilizados, ifnull(project_list, '')[:100] AS muestra_proyectos_atendidos,

       round(mid_y::DECIMAL(38, 12), 6)::DOUBLE AS latitud_promedio_obras,
       round(mid_x::DECIMAL(38, 12), 6)::DOUBLE AS longitud_promedio_obras,
       round(y0, 6)::DOUBLE AS latitud_min_obras, round(y1, 6)::DOUBLE AS latitud_max_obras,
       round(x0, 6)::DOUBLE AS longitud_min_obras, round(x1, 6)::DOUBLE AS longitud_max_obras,
       round(sd_y, 6)::DOUBLE AS dispersion_latitud, round(sd_x, 6)::DOUBLE AS dispersion_longitud,
       CASE WHEN sd_y + sd_x <= 0.01 THEN 'DISPERSION_MUY_BAJA' WHEN sd_y + sd_x <= 0.05 THEN 'DISPERSION_BAJA'
            WHEN sd_y + sd_x <= 0.1 THEN 'DISPERSION_MEDIA' WHEN sd_y + sd_x <= 0.2 THEN 'DISPERSION_ALTA'
            ELSE 'DISPERSION_MUY_ALTA' END AS categoria_dispersion_geografica,
       area::DOUBLE AS area_cobertura_aproximada_km2, diagonal::DOUBLE AS distancia_maxima_entre_obras_km,

       ifnull(MAP {'DENSIDAD_ALTA_COMERCIAL': 'CLIENTE_ZONA_COMERCIAL',
                   'DENSIDAD_MEDIA_RESIDENCIAL': 'CLIENTE_ZONA_RESIDENCIAL',
                   'DENSIDAD_BAJA_PERIFERICA': 'CLIENTE_ZONA_PERIFERICA'}[density], 'CLIENTE_ZONA_MIXTA')
           AS perfil_cliente_por_zona,
       ifnull(MAP {'ANILLO_CENTRO_5KM': 'CLIENTE_CENTRO_CIUDAD', 'ANILLO_MEDIO_10KM': 'CLIENTE_ZONA_INTERMEDIA',
                   'ANILLO_EXTERIOR_20KM': 'CLIENTE_ZONA_EXTERIOR'}[ring], 'CLIENTE_ZONA_LEJANA')
           AS perfil_cliente_por_distancia,
       1::BIGINT AS zonas_diferentes_dia, 1::BIGINT AS cuadrantes_diferentes_dia,
       'CONCENTRADO_ZONA_UNICA' AS patron_concentracion_geografica,

       CASE WHEN undelivered > 0 THEN 'ALERTA: Pedidos no entregados'
            WHEN fulfilment < 70 THEN 'ALERTA: Bajo cumplimiento'
            WHEN 2 * short > n THEN 'ALERTA: Muchos faltantes'
            WHEN total::DECIMAL(38, 9) > 400 THEN 'ALERTA: Ciclos muy largos'
            WHEN n > 20 THEN 'ALERTA: Sobrecarga operativa'
            WHEN efficiency < 15 THEN 'ALERTA: Baja eficiencia ciclo'
            WHEN diagonal > 50 THEN 'ALERTA: Obras muy dispersas geográficamente'
            WHEN area > 100 THEN 'ALERTA: Área de cobertura muy amplia'
            WHEN zone = 'ZONA_SIN_COORDENADAS' THEN 'ALERTA: Faltan coordenadas geográficas'
            ELSE 'OPERACION_NORMAL' END AS alerta_operacional,

       (sum(n) OVER so_far)::BIGINT AS pedidos_acumulados_mes_zona,
       sum(ordered) OVER so_far AS volumen_acumulado_mes_zona,
       (row_number() OVER by_volume)::INT AS ranking_cliente_dia_zona,
       round((100 * ordered / nullif(sum(ordered) OVER (PARTITION BY zone, day), 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS participacion_cliente_zona_dia_pct
FROM measured
WINDOW so_far AS (PARTITION BY cust_code, zone, date_trunc('month', day)
                  ORDER BY day, no_cli NULLS FIRST, quadrant, ring, density, file_date),
       by_volume AS (PARTITION BY zone, day
                     ORDER BY ordered DESC, cust_code, no_cli NULLS FIRST, quadrant, ring, density, file_date)
