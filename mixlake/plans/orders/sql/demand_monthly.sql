WITH days AS (
    SELECT *, strftime(fecha_pedido, '%Y-%m') AS periodo_mes FROM ${orders_daily}
), votes AS (
    SELECT cust_code, no_cli, periodo_mes, topic, label, count(*) AS times
    FROM days
    UNPIVOT (label FOR topic IN (
        zona_geografica_obra, cuadrante_obra, anillo_distancia_obra, densidad_urbana_obra, perfil_cliente_por_zona,
        perfil_cliente_por_distancia, patron_concentracion_geografica, categoria_dispersion_geografica,
        alerta_operacional, categoria_performance, intensidad_dia, categoria_volumen_dia, diversidad_productos,
        dia_semana_nombre))
    GROUP BY ALL
), winners AS (
    SELECT cust_code, no_cli, periodo_mes, map(list(topic), list(winner)) AS top, map(list(topic), list(seen)) AS kinds
    FROM (SELECT cust_code, no_cli, periodo_mes, topic, first(label ORDER BY times DESC, label) AS winner,
                 count(*) AS seen
          FROM votes GROUP BY ALL)
    GROUP BY ALL
), months AS (
    SELECT cust_code, no_cli, periodo_mes, min(fecha_pedido) AS first_day, max(fecha_pedido) AS last_seen,
           count(DISTINCT fecha_pedido) AS active, sum(total_pedidos_dia)::BIGINT AS n,
           sum(volumen_pedido_dia) AS ordered, sum(volumen_entregado_dia) AS delivered,
           sum(pedidos_cumplidos_completos)::BIGINT AS whole,
           count(*) FILTER (alerta_operacional LIKE 'ALERTA%') AS alerts,
           max(area_cobertura_aproximada_km2) AS widest, max(distancia_maxima_entre_obras_km) AS longest,
           sum(COLUMNS('^(ordenes_|obras_|productos_|proyectos_|pedidos_(casi|con|no)).*'))::BIGINT AS "sum_\0",
           avg(COLUMNS('.*(promedio|_km).*')::DECIMAL(30, 6))::DECIMAL(38, 11) AS "avg_\0"
    FROM days
    GROUP BY cust_code, no_cli, periodo_mes
), rated AS (
    SELECT m.*, top, kinds, top['zona_geografica_obra'] AS zone,
           round((100 * active / if(month(first_day) = 2, 28, day(last_day(first_day))))::DECIMAL(38, 9), 2) AS busy,
           if(ordered > 0, round((100 * delivered / ordered)::DECIMAL(38, 9), 2), 0) AS e,
           round((100 * whole / n)::DECIMAL(38, 9), 2) AS f, round((100 * alerts / active)::DECIMAL(38, 9), 2) AS a
    FROM months m
    JOIN winners w ON m.cust_code = w.cust_code AND m.no_cli IS NOT DISTINCT FROM w.no_cli
                  AND m.periodo_mes = w.periodo_mes
), compared AS (
    SELECT *, nullif(greatest(lag(n) OVER history, 0), 0) AS n1,
           nullif(greatest(lag(n, 12) OVER history, 0), 0) AS n12,
           nullif(greatest(lag(ordered) OVER history, 0), 0) AS v1,
           nullif(greatest(lag(ordered, 12) OVER history, 0), 0) AS v12,
           round((100 * (ordered - v12) / v12)::DECIMAL(38, 9), 2) AS growth,
           row_number() OVER (PARTITION BY periodo_mes ORDER BY ordered DESC, cust_code, no_cli NULLS FIRST) AS k
    FROM rated
    WINDOW history AS (PARTITION BY cust_code ORDER BY periodo_mes, no_cli NULLS FIRST)
)
SELECT cust_code, no_cli, periodo_mes,

       year(first_day)::INT AS ano_pedido, month(first_day)::INT AS mes_numero,
       quarter(first_day)::INT AS trimestre_numero, ano_pedido || '-Q' || trimestre_numero AS periodo_trimestre,
       n AS total_pedidos_mes, active AS dias_activos_mes, first_day AS primera_fecha_actividad_mes,
       last_seen AS ultima_fecha_actividad_mes, ordered AS volumen_pedido_mes, delivered AS volumen_entregado_mes,
       whole AS pedidos_cumplidos_mes,
       round((n / active)::DECIMAL(38, 9), 2)::DOUBLE AS pedidos_promedio_por_dia_activo,
       round((ordered / active)::DECIMAL(38, 9), 2)::DOUBLE AS volumen_promedio_por_dia_activo,
       busy::DOUBLE AS frecuencia_actividad_mes_pct, e::DOUBLE AS eficiencia_entrega_mes_pct,
       f::DOUBLE AS tasa_cumplimiento_completo_mes_pct,

       sum_ordenes_unicas_dia AS total_ordenes_mes, sum_obras_dia AS total_obras_mes,
       sum_productos_diferentes_dia AS total_productos_mes, sum_proyectos_diferentes_dia AS total_proyectos_mes,
       sum_pedidos_casi_completos AS pedidos_casi_completos_mes, sum_pedidos_con_faltante AS pedidos_con_faltante_mes,
       sum_pedidos_no_entregados AS pedidos_no_entregados_mes,
       round(avg_volumen_promedio_pedido, 2)::DOUBLE AS volumen_promedio_pedido_mes,
       round(avg_volumen_promedio_entregado, 2)::DOUBLE AS volumen_promedio_entregado_mes,
       round(avg_tiempo_obra_promedio, 1)::DOUBLE AS tiempo_obra_promedio_mes,
       round(avg_tiempo_espera_promedio, 1)::DOUBLE AS tiempo_espera_promedio_mes,
       round(avg_tiempo_vaciado_promedio, 1)::DOUBLE AS tiempo_vaciado_promedio_mes,
       round(avg_ciclo_total_promedio, 1)::DOUBLE AS ciclo_total_promedio_mes,
       round(avg_cumplimiento_promedio_dia, 2)::DOUBLE AS cumplimiento_promedio_mes,
       round(avg_eficiencia_ciclo_promedio_pct, 2)::DOUBLE AS eficiencia_promedio_mes,
       round((sum_obras_dia / active)::DECIMAL(38, 9), 2)::DOUBLE AS obras_promedio_por_dia_activo,

       round((100 * (n - n1) / n1)::DECIMAL(38, 9), 2)::DOUBLE AS crecimiento_pedidos_mes_pct,
       round((100 * (ordered - v1) / v1)::DECIMAL(38, 9), 2)::DOUBLE AS crecimiento_volumen_mes_pct,
       round((100 * (n - n12) / n12)::DECIMAL(38, 9), 2)::DOUBLE AS crecimiento_pedidos_ano_pct,
       growth::DOUBLE AS crecimiento_volumen_ano_pct,
       round((avg(n) OVER last_three)::DECIMAL(38, 9), 2)::DOUBLE AS promedio_movil_3m_pedidos,
       round((avg(ordered) OVER last_three)::DECIMAL(38, 9), 2)::DOUBLE AS promedio_movil_3m_volumen,
       (sum(n) OVER this_year)::BIGINT AS pedidos_acumulados_ano, sum(ordered) OVER this_year AS volumen_acumulado_ano,
       CASE WHEN growth >= 50 THEN 'CRECIMIENTO_ACELERADO' WHEN growth >= 20 THEN 'CRECIMIENTO_ALTO'
            WHEN growth >= 5 THEN 'CRECIMIENTO_MODERADO' WHEN growth >= -5 THEN 'CRECIMIENTO_ESTABLE'
            WHEN growth >= -20 THEN 'DECRECIMIENTO_MODERADO' ELSE 'DECRECIMIENTO_ALTO'
       END AS clasificacion_crecimiento,

       (row_number() OVER (market ORDER BY n DESC, cust_code, no_cli NULLS FIRST))::INT AS ranking_pedidos_general_mes,
       k::INT AS ranking_volumen_general_mes,
       (row_number() OVER (market ORDER BY e DESC, cust_code, no_cli NULLS FIRST))::INT
           AS ranking_eficiencia_general_mes,
       (row_number() OVER (market ORDER BY f DESC, cust_code, no_cli NULLS FIRST))::INT
           AS ranking_cumplimiento_general_mes,
       (row_number() OVER (zone_market ORDER BY k))::INT AS ranking_volumen_zona_predominante_mes,
       round((100 * n / sum(n) OVER market)::DECIMAL(38, 11), 3)::DOUBLE AS participacion_pedidos_mercado_pct,
       round((100 * ordered / nullif(sum(ordered) OVER market, 0))::DECIMAL(38, 11), 3)::DOUBLE
           AS participacion_volumen_mercado_pct,
       round((100 * ordered / nullif(sum(ordered) OVER zone_market, 0))::DECIMAL(38, 11), 2)::DOUBLE
           AS participacion_volumen_zona_predominante_pct,
       CASE WHEN k <= 10 AND busy >= 80 THEN 'CLIENTE_ESTRATEGICO_A+'
            WHEN k <= 20 AND busy >= 60 THEN 'CLIENTE_ESTRATEGICO_A'
            WHEN k <= 50 AND busy >= 40 THEN 'CLIENTE_IMPORTANTE_B+'
            WHEN k <= 100 AND busy >= 20 THEN 'CLIENTE_IMPORTANTE_B' WHEN busy >= 30 THEN 'CLIENTE_REGULAR_C+'
            WHEN busy >= 10 THEN 'CLIENTE_REGULAR_C' ELSE 'CLIENTE_OCASIONAL_D' END AS segmentacion_estrategica,

       kinds['zona_geografica_obra'] AS zonas_diferentes_mes, kinds['cuadrante_obra'] AS cuadrantes_diferentes_mes,
       kinds['anillo_distancia_obra'] AS anillos_diferentes_mes,
       kinds['densidad_urbana_obra'] AS densidades_diferentes_mes, zone AS zona_predominante_mes,
       top['cuadrante_obra'] AS cuadrante_predominante_mes, top['anillo_distancia_obra'] AS anillo_predominante_mes,
       top['densidad_urbana_obra'] AS densidad_predominante_mes,
       top['perfil_cliente_por_zona'] AS perfil_zona_predominante_mes,
       top['perfil_cliente_por_distancia'] AS perfil_distancia_predominante_mes,
       top['patron_concentracion_geografica'] AS patron_concentracion_predominante,
       top['categoria_dispersion_geografica'] AS dispersion_predominante,
       round(avg_area_cobertura_aproximada_km2, 2)::DOUBLE AS area_promedio_cobertura_mes,
       widest AS area_maxima_cobertura_mes,
       round(avg_distancia_maxima_entre_obras_km, 2)::DOUBLE AS distancia_promedio_maxima_mes,
       longest AS distancia_maxima_obras_mes,
       round(avg_latitud_promedio_obras, 6)::DOUBLE AS latitud_centro_gravedad_mes,
       round(avg_longitud_promedio_obras, 6)::DOUBLE AS longitud_centro_gravedad_mes,

       alerts AS dias_con_alertas_mes, a::DOUBLE AS porcentaje_dias_con_alertas,
       CASE WHEN e >= 95 AND f >= 90 AND a <= 10 THEN 'SALUD_EXCELENTE'
            WHEN e >= 85 AND f >= 80 AND a <= 20 THEN 'SALUD_BUENA'
            WHEN e >= 70 AND f >= 70 AND a <= 40 THEN 'SALUD_REGULAR'
            WHEN e >= 50 AND f >= 50 THEN 'SALUD_DEFICIENTE' ELSE 'SALUD_CRITICA' END AS salud_cliente,
       top['alerta_operacional'] AS tipo_alerta_predominante,
       top['categoria_performance'] AS performance_predominante_mes,
       top['intensidad_dia'] AS intensidad_predominante_mes,
       top['categoria_volumen_dia'] AS categoria_volumen_predominante_mes,
       top['diversidad_productos'] AS diversidad_productos_predominante,
       top['dia_semana_nombre'] AS dia_semana_mas_activo
FROM compared
WINDOW last_three AS (PARTITION BY cust_code ORDER BY periodo_mes, no_cli NULLS FIRST ROWS 2 PRECEDING),
       this_year AS (PARTITION BY cust_code, year(first_day) ORDER BY periodo_mes, no_cli NULLS FIRST),
       market AS (PARTITION BY periodo_mes), zone_market AS (PARTITION BY periodo_mes, zone)
