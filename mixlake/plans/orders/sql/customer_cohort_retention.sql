WITH lines AS (
    SELECT cust_code, order_qty, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY cust_code)) AS began,
           datediff('month', began, order_date) AS since
    FROM raw_pedidos
    WHERE cust_code IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT began, count(DISTINCT cust_code) AS cohort_size FROM lines GROUP BY ALL
), calendar AS (
    SELECT *, unnest(generate_series(0, datediff('month', began, (SELECT max(order_date) FROM lines)))) AS since
    FROM cohorts
)
SELECT strftime(began, '%Y-%m') AS cohort, since::INT AS months_since, cohort_size,
       count(DISTINCT cust_code) AS ordering_customers, 100 * ordering_customers / cohort_size AS retention_pct,
       ifnull(sum(order_qty), 0) AS order_qty
FROM calendar
LEFT JOIN lines USING (began, since)
GROUP BY began, since, cohort_size
