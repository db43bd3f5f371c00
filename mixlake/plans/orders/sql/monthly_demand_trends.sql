SELECT cust_code, no_cli, periodo_mes, crecimiento_pedidos_mes_pct, crecimiento_volumen_mes_pct,
       crecimiento_pedidos_ano_pct, crecimiento_volumen_ano_pct, promedio_movil_3m_pedidos,
       promedio_movil_3m_volumen, pedidos_acumulados_ano, volumen_acumulado_ano, clasificacion_crecimiento
FROM ${demand_monthly}
