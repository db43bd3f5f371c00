SELECT cust_code, no_cli, periodo_mes, ano_pedido, mes_numero, trimestre_numero, periodo_trimestre,
       total_pedidos_mes, dias_activos_mes, primera_fecha_actividad_mes, ultima_fecha_actividad_mes,
       volumen_pedido_mes, volumen_entregado_mes, pedidos_cumplidos_mes, pedidos_promedio_por_dia_activo,
       volumen_promedio_por_dia_activo, frecuencia_actividad_mes_pct, eficiencia_entrega_mes_pct,
       tasa_cumplimiento_completo_mes_pct
FROM ${demand_monthly}
