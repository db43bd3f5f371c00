FROM ${rotation_history}
WHERE periodo = (SELECT max(cod_mes) FROM inventario)
