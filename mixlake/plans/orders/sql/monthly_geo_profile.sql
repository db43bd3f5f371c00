SELECT cust_code, no_cli, periodo_mes, zonas_diferentes_mes, cuadrantes_diferentes_mes, anillos_diferentes_mes,
       densidades_diferentes_mes, zona_predominante_mes, cuadrante_predominante_mes, anillo_predominante_mes,
       densidad_predominante_mes, perfil_zona_predominante_mes, perfil_distancia_predominante_mes,
       patron_concentracion_predominante, dispersion_predominante, area_promedio_cobertura_mes,
       area_maxima_cobertura_mes, distancia_promedio_maxima_mes, distancia_maxima_obras_mes,
       latitud_centro_gravedad_mes, longitud_centro_gravedad_mes
FROM ${demand_monthly}
