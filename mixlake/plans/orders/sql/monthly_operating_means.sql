SELECT cust_code, no_cli, periodo_mes, total_ordenes_mes, total_obras_mes, total_productos_mes, total_proyectos_mes,
       pedidos_casi_completos_mes, pedidos_con_faltante_mes, pedidos_no_entregados_mes, volumen_promedio_pedido_mes,
       volumen_promedio_entregado_mes, tiempo_obra_promedio_mes, tiempo_espera_promedio_mes,
       tiempo_vaciado_promedio_mes, ciclo_total_promedio_mes, cumplimiento_promedio_mes, eficiencia_promedio_mes,
       obras_promedio_por_dia_activo
FROM ${demand_monthly}
