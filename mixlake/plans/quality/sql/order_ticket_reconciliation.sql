WITH stated AS (
    SELECT order_code, count(*) AS n, first(delv_qty ORDER BY file_date DESC, delv_qty DESC NULLS LAST) AS stated_qty
    FROM raw_pedidos
    GROUP BY ALL
), chosen AS (
    FROM raw_despachos
    QUALIFY tkt_code IS NULL
         OR row_number() OVER (PARTITION BY order_code, tkt_code ORDER BY file_date DESC, delv_qty DESC NULLS LAST) = 1
), ticketed AS (
    SELECT order_code, count(*) AS loads, sum(delv_qty) AS volume FROM chosen GROUP BY ALL
)
SELECT order_code, ifnull(n, 0) AS order_rows, stated_qty, ifnull(loads, 0) AS tickets, ifnull(volume, 0) AS ticket_qty,
       ticket_qty - ifnull(stated_qty, 0) AS difference,
       CASE WHEN n IS NULL THEN 'no_order' WHEN loads IS NULL THEN 'no_tickets'
            ELSE if(difference = 0, 'match', 'differs') END AS status
FROM stated
FULL JOIN ticketed USING (order_code)
WHERE order_code IS NOT NULL
