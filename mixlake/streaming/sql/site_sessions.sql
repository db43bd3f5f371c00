WITH marked AS (
    SELECT *, on_job_time > lag(on_job_time) OVER (PARTITION BY co_obr ORDER BY on_job_time) + INTERVAL 120 MINUTE
              AS opens
    FROM raw_despachos
    WHERE co_obr IS NOT NULL AND on_job_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY co_obr ORDER BY on_job_time) AS number FROM marked
)
SELECT co_obr, min(on_job_time) AS first_arrival, max(on_job_time) AS last_arrival, count(*) AS arrivals,
       ifnull(sum(delv_qty), 0) AS delv_qty
FROM numbered
GROUP BY co_obr, number
