WITH trips AS (
    SELECT DISTINCT truck_code, to_job_time AS leaves, at_plant_time AS back
    FROM raw_despachos
    WHERE truck_code IS NOT NULL AND to_job_time < at_plant_time
), pieces AS (
    SELECT truck_code, day, greatest(leaves, day) AS a, least(back, day + INTERVAL 1 DAY) AS b
    FROM (SELECT *, unnest(range(leaves::DATE::TIMESTAMP, back, INTERVAL 1 DAY)) AS day FROM trips)
), added AS (
    SELECT *, greatest(a, max(b) OVER (PARTITION BY truck_code, day ORDER BY a, b
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS uncovered_from
    FROM pieces
)
SELECT truck_code, day::DATE AS work_day, count(*) AS trips,
       sum(greatest(epoch_us(b) - epoch_us(uncovered_from), 0)) / 6e7 AS busy_minutes,
       (epoch_us(max(b)) - epoch_us(min(a)) - sum(greatest(epoch_us(b) - epoch_us(uncovered_from), 0))) / 6e7
           AS idle_minutes,
       100 * busy_minutes / 480 AS utilisation_pct
FROM added
GROUP BY truck_code, day
