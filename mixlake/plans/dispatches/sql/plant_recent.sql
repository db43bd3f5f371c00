SELECT plant_name, fecha_analisis, total_despachos, total_ordenes, volumen_total,
       round(tasa_otif::DECIMAL(38, 9), 2)::DOUBLE AS tasa_otif_pct,
       round(tiempo_ciclo_promedio::DECIMAL(38, 9), 1)::DOUBLE AS tiempo_ciclo_min
FROM ${plant_otif_daily}
WHERE fecha_analisis >= ${report_date} - 7
ORDER BY fecha_analisis DESC, total_despachos DESC, plant_code, plant_name NULLS FIRST, plant_latitud NULLS FIRST,
         plant_longitud NULLS FIRST, file_date
LIMIT 20
