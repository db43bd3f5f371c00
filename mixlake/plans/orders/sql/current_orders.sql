SELECT order_code, file_date, delv_qty, order_qty, order_date, cust_code,
       min(file_date) OVER whole AS first_file_date, count(*) OVER whole AS versions
FROM raw_pedidos
WHERE order_code IS NOT NULL
WINDOW whole AS (PARTITION BY order_code)
QUALIFY row_number() OVER (whole ORDER BY file_date DESC, delv_qty DESC NULLS LAST, order_qty DESC NULLS LAST,
                                          order_date DESC NULLS LAST, cust_code DESC NULLS LAST) = 1
