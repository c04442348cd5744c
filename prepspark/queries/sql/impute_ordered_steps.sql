WITH
-- include: readings
,
first_fill AS (SELECT * REPLACE (coalesce(temp_max, favg(temp_max) OVER ()) AS temp_max) FROM readings),
second_fill AS (
    SELECT * REPLACE (coalesce(temp_avg, favg(temp_avg) OVER ()) AS temp_avg) FROM first_fill WHERE pressure IS NOT NULL
),
kept AS (SELECT * FROM second_fill WHERE wind_dir IS NOT NULL)
SELECT reading_id, temp_max, pressure, temp_avg, wind_dir, coalesce(pm25, median(pm25) OVER ()) AS pm25,
    coalesce(sensor_model, (SELECT sensor_model FROM kept GROUP BY 1 ORDER BY count(sensor_model) DESC, 1 LIMIT 1))
        AS sensor_model,
    coalesce(humidity::INT::VARCHAR, 'Unknown') AS humidity
FROM kept
