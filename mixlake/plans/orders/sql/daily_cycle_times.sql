SELECT cust_code, no_cli, fecha_pedido, zona_geografica_obra, cuadrante_obra, anillo_distancia_obra,
       densidad_urbana_obra, file_date, tiempo_obra_promedio, tiempo_espera_promedio, tiempo_vaciado_promedio,
       tiempo_salida_promedio, tiempo_retorno_promedio, ciclo_total_promedio, eficiencia_ciclo_promedio_pct,
       frecuencia_promedio_dia, frecuencia_minima, frecuencia_maxima
FROM ${orders_daily}
