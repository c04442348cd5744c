-- include: readings
,
-- One row per reading and measure.
measures AS (
    SELECT row_id, reading_id, unnest(range(1, 12)) AS place,
        unnest(['temp_avg', 'temp_max', 'temp_min', 'pressure', 'humidity', 'visibility', 'wind_speed', 'wind_max',
            'rain', 'ozone', 'pm25']) AS column_name,
        unnest([temp_avg, temp_max, temp_min, pressure, humidity, visibility, wind_speed, wind_max,
            rain, ozone, pm25]) AS x
    FROM readings
)
