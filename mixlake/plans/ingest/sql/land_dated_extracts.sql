SELECT format('{0}/{0}_{1}.csv', entity, strftime(${report_date}, '%Y%m%d')) AS landed_path,
       nullif(cust_code, '') AS cust_code, nullif(de_obr, '') AS de_obr, count(*) AS landed_rows,
       ifnull(sum(order_qty), 0) AS order_qty, ifnull(sum(delv_qty), 0) AS delv_qty, max(start_time) AS last_start
FROM (SELECT 'pedidos' AS entity, cust_code, de_obr, order_qty, delv_qty, start_time FROM raw_pedidos
      UNION ALL
      SELECT 'despachos', cust_code, de_obr, order_qty, delv_qty, start_time FROM raw_despachos)
GROUP BY entity, 2, 3
