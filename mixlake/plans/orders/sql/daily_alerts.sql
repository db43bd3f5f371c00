SELECT cust_code, no_cli, fecha_pedido, zona_geografica_obra, cuadrante_obra, anillo_distancia_obra,
       densidad_urbana_obra, file_date, alerta_operacional
FROM ${orders_daily}
