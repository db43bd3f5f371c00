SELECT id, producto, cantidad, precio, cantidad * precio AS total
FROM lineas_venta
