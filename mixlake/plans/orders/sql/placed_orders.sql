WITH sites AS (
    SELECT *, obra_latitud AS y, obra_longitud AS x, x IS NULL OR y IS NULL AS unplaced,
           111 * sqrt((y + 12.05) ^ 2 + ((x + 77.05) * cos(radians(y))) ^ 2) AS km
    FROM raw_pedidos
)
SELECT * EXCLUDE (unplaced, km),
       CASE WHEN unplaced THEN 'ZONA_SIN_COORDENADAS'
            WHEN x BETWEEN -77.2 AND -76.8 AND y BETWEEN -12.35 AND -11.8
                THEN if(y >= -12, 'ZONA_NORTE', if(y >= -12.15, 'ZONA_CENTRO', 'ZONA_SUR'))
            WHEN x BETWEEN -76.8 AND -76.5 THEN 'ZONA_ESTE'
            WHEN x BETWEEN -77.5 AND -77.2 THEN 'ZONA_OESTE'
            ELSE 'ZONA_PERIFERICA' END AS zona_geografica_obra,
       CASE WHEN unplaced THEN 'SIN_COORDENADAS'
            WHEN y >= -12.05 THEN if(x >= -77.05, 'CUADRANTE_NOROESTE', 'CUADRANTE_NORESTE')
            ELSE if(x >= -77.05, 'CUADRANTE_SUROESTE', 'CUADRANTE_SURESTE') END AS cuadrante_obra,
       CASE WHEN unplaced THEN 'SIN_COORDENADAS' WHEN km <= 5 THEN 'ANILLO_CENTRO_5KM'
            WHEN km <= 10 THEN 'ANILLO_MEDIO_10KM' WHEN km <= 20 THEN 'ANILLO_EXTERIOR_20KM'
            ELSE 'ANILLO_LEJANO_MAS20KM' END AS anillo_distancia_obra,
       CASE WHEN unplaced THEN 'DENSIDAD_DESCONOCIDA'
            WHEN y BETWEEN -12.08 AND -12.02 AND x BETWEEN -77.08 AND -77.02 THEN 'DENSIDAD_ALTA_COMERCIAL'
            WHEN y BETWEEN -12.2 AND -11.9 AND x BETWEEN -77.15 AND -76.9 THEN 'DENSIDAD_MEDIA_RESIDENCIAL'
            WHEN y BETWEEN -12.3 AND -11.8 AND x BETWEEN -77.3 AND -76.7 THEN 'DENSIDAD_MEDIA_MIXTA'
            ELSE 'DENSIDAD_BAJA_PERIFERICA' END AS densidad_urbana_obra
FROM sites
