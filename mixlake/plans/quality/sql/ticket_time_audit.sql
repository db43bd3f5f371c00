WITH timed AS (
    SELECT plant_code, file_date,
           [to_job_time, on_job_time, begin_unld_time, end_unld_time, to_plant_time, at_plant_time] AS clocks,
           [tiempo_a_obra, tiempo_espera, tiempo_vaciado, tiempo_salida, tiempo_a_planta] AS legs
    FROM raw_despachos
), checked AS (
    SELECT *, list_count(clocks) < 6 AS no_clock, list_count(legs) < 5 AS no_leg,
           list_contains([clocks[i + 1] < clocks[i] FOR i IN range(1, 6)], true) AS disorder,
           list_contains([abs(epoch_us(clocks[i + 1]) - epoch_us(clocks[i]) - legs[i]::DECIMAL(38, 2) * 60000000)
                          > 60000000 FOR i IN range(1, 6)], true) AS mismatch
    FROM timed
)
SELECT plant_code, file_date, count(*) AS tickets, count(*) FILTER (no_clock) AS missing_clock,
       count(*) FILTER (no_leg) AS missing_leg, count(*) FILTER (disorder) AS clock_disorder,
       count(*) FILTER (mismatch) AS leg_mismatch,
       count(*) FILTER (NOT (no_clock OR no_leg OR disorder OR mismatch)) AS clean_tickets
FROM checked
GROUP BY ALL
