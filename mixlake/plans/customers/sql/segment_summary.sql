SELECT segmento_principal, count(*) AS total_clientes,
       round(avg(credit_utilization_pct::DECIMAL(30, 2))::DECIMAL(38, 9), 2)::DOUBLE AS utilizacion_credito_promedio,
       round(avg(average_delay::DECIMAL(30, 9))::DECIMAL(38, 9), 1)::DOUBLE AS delay_promedio_dias,
       round(avg(credit_line::DECIMAL(30, 6))::DECIMAL(38, 7))::DOUBLE AS linea_credito_promedio,
       round((100 * count(*) / (SELECT count(*) FROM raw_clientes))::DECIMAL(38, 9), 2)::DOUBLE AS porcentaje_total
FROM ${customer_segments}
GROUP BY segmento_principal
