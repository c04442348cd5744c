SELECT reading_id,
    nullif(count(station_id) OVER (PARTITION BY station_id), 0) / count(station_id) OVER () AS station_share,
    nullif(count(sensor_model) OVER (PARTITION BY sensor_model), 0) / count(sensor_model) OVER () AS model_share,
    nullif(count(wind_dir) OVER (PARTITION BY wind_dir), 0) / count(wind_dir) OVER () AS wind_share
FROM air_readings
