SELECT plant_code, date_trunc('hour', on_job_time) AS hour_start, count(*) AS arrivals,
       count(*) FILTER (date_trunc('second', on_job_time) > date_trunc('second', start_time) + INTERVAL 30 MINUTE)
           AS late_arrivals,
       ifnull(sum(delv_qty), 0) AS delv_qty, avg(tiempo_espera) AS mean_wait_minutes
FROM raw_despachos
WHERE plant_code IS NOT NULL AND on_job_time IS NOT NULL
GROUP BY ALL
