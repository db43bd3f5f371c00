WITH trips AS (
    SELECT DISTINCT plant_code, truck_code, to_job_time AS leaves, at_plant_time AS back
    FROM raw_despachos
    WHERE plant_code IS NOT NULL AND truck_code IS NOT NULL AND to_job_time < at_plant_time
), pieces AS (
    SELECT plant_code, day, greatest(leaves, day) AS since, back
    FROM (SELECT *, unnest(range(leaves::DATE::TIMESTAMP, back, INTERVAL 1 DAY)) AS day FROM trips)
), moments AS (
    SELECT plant_code, day, moment, count(*) AS trips,
           count(*) FILTER (since <= moment AND moment < back) AS under_way
    FROM (SELECT DISTINCT plant_code, day, since AS moment FROM pieces)
    JOIN pieces USING (plant_code, day)
    GROUP BY ALL
)
SELECT plant_code, day::DATE AS work_day, trips, under_way AS peak_trips, moment AS peak_time
FROM moments
QUALIFY row_number() OVER (PARTITION BY plant_code, day ORDER BY under_way DESC, moment) = 1
