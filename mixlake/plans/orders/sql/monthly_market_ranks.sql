SELECT cust_code, no_cli, periodo_mes, ranking_pedidos_general_mes, ranking_volumen_general_mes,
       ranking_eficiencia_general_mes, ranking_cumplimiento_general_mes, ranking_volumen_zona_predominante_mes,
       participacion_pedidos_mercado_pct, participacion_volumen_mercado_pct,
       participacion_volumen_zona_predominante_pct, segmentacion_estrategica
FROM ${demand_monthly}
