WITH pours AS (
    SELECT DISTINCT order_code, begin_unld_time AS a, end_unld_time AS b
    FROM raw_despachos
    WHERE begin_unld_time <= end_unld_time
), breaks AS (
    SELECT *, greatest(epoch_us(a) - epoch_us(max(b) OVER earlier), 0) AS gap
    FROM pours
    WINDOW earlier AS (PARTITION BY order_code ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT order_code, count(*) AS pours, min(a) AS pour_start, max(b) AS pour_end, count(*) FILTER (gap > 0) AS gaps,
       sum(gap) / 6e7 AS gap_minutes, max(gap) / 6e7 AS longest_gap_minutes, frecuencia,
       if(frecuencia IS NULL, NULL, count(*) FILTER (gap > 0 AND gap / 6e7 > frecuencia)) AS gaps_over_spacing
FROM breaks
JOIN (SELECT order_code, max(frecuencia) AS frecuencia FROM raw_despachos GROUP BY ALL) USING (order_code)
GROUP BY order_code, frecuencia
HAVING count(*) >= 2
