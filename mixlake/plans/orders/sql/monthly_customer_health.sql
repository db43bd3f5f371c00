SELECT cust_code, no_cli, periodo_mes, dias_con_alertas_mes, porcentaje_dias_con_alertas, salud_cliente,
       tipo_alerta_predominante, performance_predominante_mes, intensidad_predominante_mes,
       categoria_volumen_predominante_mes, diversidad_productos_predominante, dia_semana_mas_activo
FROM ${demand_monthly}
