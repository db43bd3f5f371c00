SELECT cust_code, no_cli, fecha_pedido, zona_geografica_obra, cuadrante_obra, anillo_distancia_obra,
       densidad_urbana_obra, file_date, pedidos_acumulados_mes_zona, volumen_acumulado_mes_zona,
       ranking_cliente_dia_zona, participacion_cliente_zona_dia_pct
FROM ${orders_daily}
