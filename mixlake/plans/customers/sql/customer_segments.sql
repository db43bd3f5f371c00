WITH rated AS (
    SELECT *, round((100 * available_credit / nullif(credit_line, 0))::DECIMAL(38, 9), 2)::DOUBLE AS share,
           customer_behaviour_calification = 'BUENO' AS good, customer_behaviour_calification = 'MALO' AS bad,
           if(good, corporative_segmentation, NULL) AS good_tier
    FROM raw_clientes
)
SELECT cust_code, no_cli, brand_name, active_flg, corporative_segmentation, client_type, client_nature, client_origin,
       customer_behaviour_calification, customer_behaviour_ranking, average_delay, available_credit, credit_line,
       share AS credit_utilization_pct,
       CASE WHEN average_delay <= 5 THEN 'Excelente' WHEN average_delay <= 15 THEN 'Bueno'
            WHEN average_delay <= 30 THEN 'Regular' ELSE 'Deficiente' END AS segmento_pago,
       CASE WHEN credit_line >= 500000 THEN 'Alto' WHEN credit_line >= 100000 THEN 'Medio'
            WHEN credit_line >= 20000 THEN 'Bajo' ELSE 'Mínimo' END AS segmento_credito,
       CASE good_tier WHEN 'PREMIUM' THEN if(average_delay <= 10, 'VIP', 'Premium')
                      WHEN 'CORPORATIVO' THEN if(average_delay <= 15, 'Corporativo A', 'Corporativo B')
                      WHEN 'MASIVO' THEN 'Masivo A' ELSE if(bad, 'Riesgo', 'Estándar') END AS segmento_principal,
       CASE WHEN good AND share <= 60 THEN if(share <= 30, 'Alto Potencial', 'Medio Potencial')
            ELSE if(share > 90, 'Saturado', 'Bajo Potencial') END AS potencial_crecimiento,
       ifnull(list_position(['PREMIUM', 'CORPORATIVO', 'MASIVO'], good_tier), if(bad, 5, 4)) AS prioridad_comercial,
       country_name, region_name, zone_name
FROM rated
