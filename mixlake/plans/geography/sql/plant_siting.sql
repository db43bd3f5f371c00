WITH RECURSIVE demand AS (
    SELECT obra_latitud::DOUBLE AS y, obra_longitud::DOUBLE AS x, count(*) AS n, sum(order_qty) AS volume
    FROM raw_pedidos
    WHERE order_qty > 0 AND obra_latitud BETWEEN -13 AND -11 AND obra_longitud BETWEEN -78 AND -76
    GROUP BY ALL
), today AS ${plant_positions}, steps AS (
    SELECT 0 AS step, plant_code, lat::DOUBLE AS latitud, lon::DOUBLE AS longitud, 0::BIGINT AS order_rows,
           0::DECIMAL(38, 2) AS order_qty
    FROM today
    UNION ALL
    SELECT step + 1, plant_code, ifnull(sum(y * volume) / sum(volume), latitud),
           ifnull(sum(x * volume) / sum(volume), longitud), ifnull(sum(n), 0), ifnull(sum(volume), 0)
    FROM steps
    LEFT JOIN (SELECT demand.*,
                      first(plant_code ORDER BY (y - latitud) ^ 2 + ((x - longitud) * cos(radians(12.05))) ^ 2,
                                                plant_code) AS plant_code
               FROM demand, steps GROUP BY ALL) USING (plant_code)
    WHERE step < 10
    GROUP BY step, plant_code, latitud, longitud
)
SELECT plant_code, latitud, longitud,
       111 * sqrt((latitud - lat) ^ 2 + ((longitud - lon) * cos(radians(12.05))) ^ 2) AS moved_km, order_rows, order_qty
FROM steps
JOIN today USING (plant_code)
WHERE step = 10
