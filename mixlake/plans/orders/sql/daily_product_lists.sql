SELECT cust_code, no_cli, fecha_pedido, zona_geografica_obra, cuadrante_obra, anillo_distancia_obra,
       densidad_urbana_obra, file_date, muestra_productos_utilizados, tamanos_carga_utilizados,
       elementos_utilizados, muestra_proyectos_atendidos
FROM ${orders_daily}
