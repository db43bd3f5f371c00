WITH RECURSIVE sites AS (
    SELECT co_obr, obra_latitud AS y, obra_longitud AS x, sum(sum(order_qty)) OVER (PARTITION BY co_obr) AS volume
    FROM raw_pedidos
    WHERE co_obr IS NOT NULL AND obra_latitud BETWEEN -13 AND -11 AND obra_longitud BETWEEN -78 AND -76
    GROUP BY co_obr, y, x
    QUALIFY row_number() OVER (PARTITION BY co_obr ORDER BY count(*) DESC, y, x) = 1
), links AS (
    SELECT a.co_obr AS site, b.co_obr AS neighbour
    FROM sites a
    JOIN sites b ON b.y BETWEEN a.y - 0.0003 AND a.y + 0.0003
    WHERE 111 * sqrt((a.y - b.y) ^ 2 + ((a.x - b.x) * cos(radians(12.05))) ^ 2) <= 0.03
), reached AS (
    SELECT site AS origin, site FROM links GROUP BY site HAVING site = min(neighbour)
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (site) WHERE neighbour > origin
)
SELECT co_obr, cluster_id, count(*) OVER together AS cluster_sites,
       ifnull(sum(volume) OVER together, 0) AS cluster_order_qty
FROM sites
JOIN (SELECT site AS co_obr, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (co_obr)
WINDOW together AS (PARTITION BY cluster_id)
