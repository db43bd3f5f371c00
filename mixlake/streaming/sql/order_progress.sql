SELECT order_code, asked AS order_qty, count(file_date) AS tickets, ifnull(sum(delv_qty), 0) AS delivered_qty,
       max(on_job_time) AS last_arrival,
       CASE WHEN tickets = 0 THEN 'waiting' WHEN asked > 0 AND 100 * delivered_qty >= 95 * asked THEN 'complete'
            ELSE 'partial' END AS status
FROM (SELECT order_code, max(order_qty) AS asked FROM raw_pedidos WHERE order_code IS NOT NULL GROUP BY ALL)
LEFT JOIN raw_despachos USING (order_code)
GROUP BY order_code, asked
