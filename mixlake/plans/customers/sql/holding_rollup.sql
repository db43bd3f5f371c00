WITH RECURSIVE owners AS (
    SELECT cust_code, min(client_parent_holding_id) FILTER (client_parent_holding_id <> cust_code) AS parent
    FROM raw_clientes
    WHERE cust_code IS NOT NULL
    GROUP BY ALL
), below AS (
    SELECT cust_code, ifnull(parent, cust_code) AS root_code, (parent IS NOT NULL)::INT AS depth
    FROM owners
    WHERE parent IS NULL OR parent NOT IN (SELECT cust_code FROM owners)
    UNION ALL
    SELECT owners.cust_code, root_code, depth + 1 FROM below JOIN owners ON parent = below.cust_code
), members AS (
    SELECT cust_code, root_code, depth, root_code IS NULL AS in_loop, ifnull(volume, 0) AS own_order_qty
    FROM owners
    LEFT JOIN below USING (cust_code)
    LEFT JOIN (SELECT cust_code, sum(order_qty) AS volume FROM raw_pedidos GROUP BY ALL) USING (cust_code)
)
SELECT *, if(in_loop, NULL, count(*) OVER holding) AS group_customers,
       if(in_loop, NULL, sum(own_order_qty) OVER holding) AS group_order_qty
FROM members
WINDOW holding AS (PARTITION BY root_code)
