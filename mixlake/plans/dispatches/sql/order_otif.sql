WITH totals AS (
    SELECT order_code, order_date::DATE AS day, cust_code, de_obr, plant_name, file_date,
           sum(order_qty) AS ordered, sum(delv_qty) AS delivered, count(*) AS tickets,
           count(*) FILTER (delv_qty >= order_qty) AS complete, min(start_time) AS planned, max(on_job_time) AS actual
    FROM raw_despachos
    WHERE order_code IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), measured AS (
    SELECT *, epoch(date_trunc('second', actual) - date_trunc('second', planned)) / 60 AS delay,
           (100 * delivered / nullif(ordered, 0))::DECIMAL(38, 9) AS fill
    FROM totals
)
SELECT order_code, day AS order_date, cust_code, de_obr, plant_name, ordered AS order_qty, delivered AS delv_qty,
       tickets AS total_despachos, complete AS despachos_completos, planned AS planned_delivery_time,
       actual AS actual_delivery_time, delay AS delivery_delay_minutes, round(fill, 2)::DOUBLE AS qty_fill_rate,
       (delay <= 30) IS TRUE AS is_on_time, (fill >= 95) IS TRUE AS is_in_full, is_on_time AND is_in_full AS is_otif,
       CASE WHEN is_otif THEN 'Perfect' WHEN delay > 30 AND is_in_full THEN 'Late'
            WHEN is_on_time AND fill < 95 THEN 'Short' ELSE 'Late&Short' END AS otif_category,
       file_date
FROM measured
