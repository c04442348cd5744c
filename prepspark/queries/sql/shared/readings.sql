-- The air readings with null for NaN and infinity, and a number that tells repeated rows apart.
readings AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, reading_id, station_id, measured_at, received_at, sensor_model, wind_dir,
        CASE WHEN isfinite(temp_avg) THEN temp_avg END AS temp_avg,
        CASE WHEN isfinite(temp_max) THEN temp_max END AS temp_max,
        CASE WHEN isfinite(temp_min) THEN temp_min END AS temp_min,
        CASE WHEN isfinite(pressure) THEN pressure END AS pressure,
        humidity::DOUBLE AS humidity,
        CASE WHEN isfinite(visibility) THEN visibility END AS visibility,
        CASE WHEN isfinite(wind_speed) THEN wind_speed END AS wind_speed,
        CASE WHEN isfinite(wind_max) THEN wind_max END AS wind_max,
        CASE WHEN isfinite(rain) THEN rain END AS rain,
        CASE WHEN isfinite(ozone) THEN ozone END AS ozone,
        CASE WHEN isfinite(pm25) THEN pm25 END AS pm25
    FROM air_readings
)
