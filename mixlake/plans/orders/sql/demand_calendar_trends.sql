WITH months AS (
    SELECT cust_code, date_trunc('month', order_date) AS month, ifnull(sum(order_qty), 0) AS volume,
           count(DISTINCT order_date::DATE) AS active
    FROM raw_pedidos
    WHERE cust_code IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.cust_code, strftime(m.month, '%Y-%m') AS periodo_mes, m.volume AS volumen_pedido_mes,
       round((100 * (m.volume - p.volume) / p.volume)::DECIMAL(38, 9), 2)::DOUBLE AS crecimiento_volumen_mes_pct,
       round((100 * (m.volume - y.volume) / y.volume)::DECIMAL(38, 9), 2)::DOUBLE AS crecimiento_volumen_ano_pct,
       (SELECT round(avg(volume)::DECIMAL(38, 9), 2)::DOUBLE FROM months r
        WHERE r.cust_code = m.cust_code AND r.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month)
           AS promedio_movil_3m_volumen,
       round((100 * m.active / day(last_day(m.month)))::DECIMAL(38, 9), 2)::DOUBLE AS frecuencia_actividad_mes_pct
FROM months m
LEFT JOIN months p ON p.cust_code = m.cust_code AND p.month = m.month - INTERVAL 1 MONTH AND p.volume > 0
LEFT JOIN months y ON y.cust_code = m.cust_code AND y.month = m.month - INTERVAL 1 YEAR AND y.volume > 0
