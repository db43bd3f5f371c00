SELECT cust_code, no_cli, fecha_pedido, zona_geografica_obra, cuadrante_obra, anillo_distancia_obra,
       densidad_urbana_obra, file_date, latitud_promedio_obras, longitud_promedio_obras, latitud_min_obras,
       latitud_max_obras, longitud_min_obras, longitud_max_obras, dispersion_latitud, dispersion_longitud,
       categoria_dispersion_geografica, area_cobertura_aproximada_km2, distancia_maxima_entre_obras_km
FROM ${orders_daily}
