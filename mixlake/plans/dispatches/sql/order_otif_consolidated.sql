SELECT order_code, count(*) AS tickets, count(DISTINCT plant_code) AS plants,
       epoch(date_trunc('second', max(on_job_time)) - date_trunc('second', min(start_time))) / 60
           AS delivery_delay_minutes,
       100 * sum(delv_qty) / nullif(sum(order_qty), 0) AS fill_sum_pct,
       100 * sum(delv_qty) / nullif(max(order_qty), 0) AS fill_max_pct,
       (delivery_delay_minutes <= 30 AND fill_sum_pct::DECIMAL(38, 9) >= 95) IS TRUE AS is_otif_sum,
       (delivery_delay_minutes <= 30 AND fill_max_pct::DECIMAL(38, 9) >= 95) IS TRUE AS is_otif_max
FROM (SELECT DISTINCT * EXCLUDE (file_date, source_file_path, inserted_at) FROM raw_despachos)
WHERE order_code IS NOT NULL AND order_date IS NOT NULL
GROUP BY order_code
