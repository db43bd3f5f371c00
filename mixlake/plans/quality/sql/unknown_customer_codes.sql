WITH mentions AS (
    SELECT cust_code, file_date, order_qty, true AS is_order FROM raw_pedidos
    UNION ALL
    SELECT cust_code, file_date, NULL, false FROM raw_despachos
)
SELECT cust_code, count(*) FILTER (is_order) AS order_rows, count(*) FILTER (NOT is_order) AS ticket_rows,
       ifnull(sum(order_qty), 0) AS order_qty, max(file_date) AS last_file_date,
       (SELECT min(c.cust_code) FROM raw_clientes c
        WHERE ltrim(trim(c.cust_code, ' '), '0') = ltrim(trim(mentions.cust_code, ' '), '0')) AS suggested_code
FROM mentions
ANTI JOIN raw_clientes USING (cust_code)
WHERE cust_code IS NOT NULL
GROUP BY cust_code
