-- The profile, given each customer's punctuality in a table called service.
WITH latest AS (
    FROM ${demand_monthly}
    QUALIFY row_number() OVER (PARTITION BY cust_code ORDER BY periodo_mes DESC, no_cli NULLS FIRST) = 1
), known AS (
    SELECT cust_code, brand_name, corporative_segmentation AS tier, active_flg, ano_pedido, zona_predominante_mes,
           ifnull(volumen_pedido_mes, 0) AS volume, ifnull(tasa_puntualidad_pct, 0) AS punctual,
           ifnull(eficiencia_entrega_mes_pct, 0)::DECIMAL(30, 2) AS delivered,
           ifnull(tasa_cumplimiento_completo_mes_pct, 0)::DECIMAL(30, 2) AS whole,
           frecuencia_actividad_mes_pct AS activity, porcentaje_dias_con_alertas AS alerts
    FROM raw_clientes
    LEFT JOIN latest USING (cust_code)
    LEFT JOIN service USING (cust_code)
)
SELECT cust_code, brand_name, tier AS corporative_segmentation, volume AS volumen_pedido_mes,
       punctual AS tasa_puntualidad_pct, ifnull(zona_predominante_mes, 'Sin Zona') AS zona_principal,
       round(0.5 * punctual::DECIMAL(30, 2) + 0.3 * delivered + 0.2 * whole, 1)::DOUBLE AS score_operacional,
       CASE WHEN tier = 'PREMIUM' AND punctual >= 75 THEN if(punctual >= 90 AND volume >= 1000, 'VIP', 'PREMIUM')
            WHEN tier = 'CORPORATIVO' THEN if(punctual >= 80, 'CORPORATIVO_A', 'CORPORATIVO_B')
            WHEN activity >= 80 AND volume >= 300 THEN 'FRECUENTE'
            WHEN punctual < 50 OR alerts > 50 THEN 'RIESGO'
            ELSE if(volume < 50, 'OCASIONAL', 'REGULAR') END AS clasificacion_cliente,
       ifnull(ano_pedido::TEXT, 'Sin Actividad') AS ultimo_periodo_activo,
       if(active_flg AND volume >= 0, if(volume > 0, 'ACTIVO', 'INACTIVO'), 'SUSPENDIDO') AS estado_cliente
FROM known
