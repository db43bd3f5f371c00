SELECT cust_code, no_cli, fecha_pedido, zona_geografica_obra, cuadrante_obra, anillo_distancia_obra,
       densidad_urbana_obra, file_date, mes_pedido, trimestre_pedido, ano_pedido, dia_semana_nombre,
       total_pedidos_dia, ordenes_unicas_dia, obras_dia, productos_diferentes_dia, proyectos_diferentes_dia,
       volumen_pedido_dia, volumen_entregado_dia, volumen_promedio_pedido, volumen_promedio_entregado,
       intensidad_dia, categoria_volumen_dia, diversidad_productos
FROM ${orders_daily}
