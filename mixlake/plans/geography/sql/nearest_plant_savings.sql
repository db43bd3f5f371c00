WITH loads AS (
    FROM raw_despachos WHERE obra_latitud BETWEEN -13 AND -11 AND obra_longitud BETWEEN -78 AND -76
), distances AS (
    SELECT *, 111 * sqrt((obra_latitud - lat) ^ 2 + ((obra_longitud - lon) * cos(radians(12.05))) ^ 2) AS km
    FROM (SELECT DISTINCT obra_latitud, obra_longitud FROM loads), ${plant_positions}
), routes AS (
    SELECT *, first(plant_code) OVER by_distance AS nearest_plant_code, km - first(km) OVER by_distance AS extra
    FROM distances
    WINDOW by_distance AS (PARTITION BY obra_latitud, obra_longitud ORDER BY km, plant_code)
)
SELECT plant_code, nearest_plant_code, count(*) AS tickets,
       count(*) FILTER (pivot_plant_code <> plant_code) AS off_pivot_tickets, sum(km) AS driven_km,
       sum(extra) AS extra_km
FROM loads
JOIN routes USING (plant_code, obra_latitud, obra_longitud)
GROUP BY ALL
