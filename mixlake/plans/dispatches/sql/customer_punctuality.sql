WITH year AS (
    SELECT *, order_date >= ${report_date} - 30 AS is_recent
    FROM ${order_otif}
    WHERE order_date >= ${report_date} - 365
), served AS (
    SELECT cust_code, plant_name, count(DISTINCT de_obr) AS sites, count(DISTINCT plant_name) AS plants,
           count(*) AS n, sum(total_despachos)::BIGINT AS tickets, sum(order_qty) AS ordered,
           sum(delv_qty) AS delivered, count(*) FILTER (is_on_time) AS punctual,
           count(*) FILTER (is_in_full) AS complete, count(*) FILTER (is_otif) AS perfect,
           count(*) FILTER (is_otif AND is_recent) AS recent, histogram(otif_category) AS categories,
           avg(delivery_delay_minutes) AS delay, stddev_samp(delivery_delay_minutes) AS spread,
           avg(qty_fill_rate) AS fill, min(order_date) AS first_day, max(order_date) AS last_day
    FROM year
    GROUP BY ALL
)
SELECT cust_code, sites AS obras_atendidas, plants AS plantas_utilizadas, n AS total_ordenes,
       tickets AS total_despachos, ordered AS volumen_ordenado_total, delivered AS volumen_entregado_total,
       punctual AS ordenes_puntuales, round((100 * punctual / n)::DECIMAL(38, 9), 2)::DOUBLE AS tasa_puntualidad_pct,
       round(delay::DECIMAL(38, 9), 1)::DOUBLE AS delay_promedio_minutos,
       round(spread::DECIMAL(38, 9), 1)::DOUBLE AS delay_desviacion_std,
       complete AS ordenes_completas, round((100 * complete / n)::DECIMAL(38, 9), 2)::DOUBLE AS tasa_completitud_pct,
       round(fill::DECIMAL(38, 9), 2)::DOUBLE AS fill_rate_promedio_pct,
       perfect AS ordenes_perfectas, round((100 * perfect / n)::DECIMAL(38, 9), 2)::DOUBLE AS tasa_otif_pct,
       ifnull(categories['Perfect'], 0)::BIGINT AS ordenes_perfect,
       ifnull(categories['Late'], 0)::BIGINT AS ordenes_late,
       ifnull(categories['Short'], 0)::BIGINT AS ordenes_short,
       ifnull(categories['Late&Short'], 0)::BIGINT AS ordenes_late_short,
       CASE WHEN 100 * perfect >= 95 * n THEN 'EXCELENTE' WHEN 100 * perfect >= 85 * n THEN 'BUENO'
            WHEN 100 * perfect >= 70 * n THEN 'REGULAR' ELSE 'NECESITA_MEJORA' END AS categoria_cliente,
       first_day AS primera_orden, last_day AS ultima_orden, (last_day - first_day + 1)::INT AS dias_como_cliente,
       round((n / dias_como_cliente)::DECIMAL(38, 9), 2)::DOUBLE AS ordenes_por_dia,
       round((100 * recent / n)::DECIMAL(38, 9), 2)::DOUBLE AS otif_ultimos_30_dias,
       first(plant_name) OVER (PARTITION BY cust_code ORDER BY n DESC, plant_name NULLS FIRST) AS planta_principal
FROM served
