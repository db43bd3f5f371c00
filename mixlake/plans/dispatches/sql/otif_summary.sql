SELECT otif_category, count(*) AS total_ordenes,
       round(avg(qty_fill_rate)::DECIMAL(38, 9), 2)::DOUBLE AS fill_rate_promedio,
       round(avg(delivery_delay_minutes)::DECIMAL(38, 9), 1)::DOUBLE AS delay_promedio_min,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 9), 2)::DOUBLE AS porcentaje_total
FROM ${order_otif}
GROUP BY otif_category
