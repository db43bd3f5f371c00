SELECT order_code, obra_latitud, obra_longitud, zona_geografica_obra, cuadrante_obra, anillo_distancia_obra,
       densidad_urbana_obra
FROM ${placed_orders}
