SELECT producto, ifnull(fsum(cantidad * precio), 0) AS total
FROM lineas_venta
WHERE producto IS NOT NULL
GROUP BY ALL
