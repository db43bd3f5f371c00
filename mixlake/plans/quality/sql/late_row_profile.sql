WITH weeks AS (
    SELECT entity, strftime(order_date, '%Y-%m') AS periodo_mes,
           greatest(ceil((file_date - order_date::DATE) / 7) - 1, 0)::INT AS weeks_late,
           count(*) AS row_count, ifnull(sum(delv_qty), 0) AS delv_qty
    FROM (SELECT 'pedidos' AS entity, order_date, file_date, delv_qty FROM raw_pedidos
          UNION ALL
          SELECT 'despachos', order_date, file_date, delv_qty FROM raw_despachos)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * sum(row_count) OVER (whole ORDER BY weeks_late) / sum(row_count) OVER whole AS arrived_pct
FROM weeks
WINDOW whole AS (PARTITION BY entity, periodo_mes)
