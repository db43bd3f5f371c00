SELECT plant_code, plant_latitud AS lat, plant_longitud AS lon
FROM raw_despachos
WHERE plant_code IS NOT NULL AND plant_latitud BETWEEN -13 AND -11 AND plant_longitud BETWEEN -78 AND -76
GROUP BY plant_code, lat, lon
QUALIFY row_number() OVER (PARTITION BY plant_code ORDER BY count(*) DESC, lat, lon) = 1
