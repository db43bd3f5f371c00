SELECT cust_code, no_cli, fecha_pedido, zona_geografica_obra, cuadrante_obra, anillo_distancia_obra,
       densidad_urbana_obra, file_date, cumplimiento_promedio_dia, pedidos_cumplidos_completos,
       pedidos_casi_completos, pedidos_con_faltante, pedidos_no_entregados, tasa_cumplimiento_completo_pct,
       eficiencia_entrega_pct, categoria_performance
FROM ${orders_daily}
