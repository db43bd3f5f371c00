SELECT plant_code, plant_name, plant_latitud, plant_longitud, fecha_analisis, COLUMNS('^tiempo_'),
       distancia_promedio_estimada, eficiencia_promedio_ciclo, productividad_promedio, COLUMNS('^porcentaje_'),
       clasificacion_eficiencia
FROM ${plant_daily}
