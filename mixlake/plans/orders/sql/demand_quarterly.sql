-- A quarter has at most three months, so a label wins by filling the middle place twice or else by being lowest.
WITH quarters AS (
    SELECT cust_code, no_cli, ano_pedido, trimestre_numero, periodo_trimestre, count(*) AS meses_activos_trimestre,
           sum(total_pedidos_mes)::BIGINT AS total_pedidos_trimestre,
           sum(volumen_pedido_mes) AS volumen_pedido_trimestre,
           sum(volumen_entregado_mes) AS volumen_entregado_trimestre,
           avg(eficiencia_entrega_mes_pct) AS eficiencia_promedio_trimestre,
           avg(tasa_cumplimiento_completo_mes_pct) AS cumplimiento_promedio_trimestre,
           list_sort(list(zona_predominante_mes)) AS z, list_sort(list(segmentacion_estrategica)) AS s,
           list_sort(list(salud_cliente)) AS h
    FROM ${demand_monthly}
    GROUP BY ALL
)
SELECT * EXCLUDE (z, s, h), if(z[2] = z[3], z[2], z[1]) AS zona_predominante_trimestre,
       if(s[2] = s[3], s[2], s[1]) AS segmentacion_predominante_trimestre,
       if(h[2] = h[3], h[2], h[1]) AS salud_predominante_trimestre
FROM quarters
