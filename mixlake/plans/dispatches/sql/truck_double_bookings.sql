WITH trips AS (
    SELECT DISTINCT truck_code, to_job_time AS leaves, at_plant_time AS back
    FROM raw_despachos
    WHERE truck_code IS NOT NULL AND to_job_time < at_plant_time
)
SELECT a.truck_code, a.leaves AS first_start, a.back AS first_end, b.leaves AS second_start, b.back AS second_end,
       (epoch_us(least(a.back, b.back)) - epoch_us(b.leaves)) / 6e7 AS overlap_minutes
FROM trips a
JOIN trips b ON a.truck_code = b.truck_code AND a.leaves <= b.leaves AND b.leaves < a.back
WHERE a.leaves < b.leaves OR a.back < b.back
