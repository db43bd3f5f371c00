SELECT plant_code, plant_name, plant_latitud, plant_longitud, fecha_analisis, periodo_mes, ano, mes,
       dia_semana_mas_frecuente, total_despachos, total_ordenes_unicas, total_camiones_utilizados,
       total_clientes_atendidos, total_obras_atendidas, volumen_total_entregado, volumen_promedio_por_despacho,
       volumen_minimo, volumen_maximo, volumen_desviacion_estandar, diferencia_volumen_vs_promedio_general,
       hora_promedio_inicio, hora_inicio_mas_temprana, hora_inicio_mas_tardia, clasificacion_volumen,
       fecha_primer_registro, fecha_ultimo_registro, dias_con_actividad
FROM ${plant_daily}
