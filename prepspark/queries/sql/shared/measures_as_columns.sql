-- The values y of each reading, back in their columns; the source follows this text.
SELECT any_value(reading_id) AS reading_id,
    max(y) FILTER (column_name = 'temp_avg') AS temp_avg,
    max(y) FILTER (column_name = 'temp_max') AS temp_max,
    max(y) FILTER (column_name = 'temp_min') AS temp_min,
    max(y) FILTER (column_name = 'pressure') AS pressure,
    max(y) FILTER (column_name = 'humidity') AS humidity,
    max(y) FILTER (column_name = 'visibility') AS visibility,
    max(y) FILTER (column_name = 'wind_speed') AS wind_speed,
    max(y) FILTER (column_name = 'wind_max') AS wind_max,
    max(y) FILTER (column_name = 'rain') AS rain,
    max(y) FILTER (column_name = 'ozone') AS ozone,
    max(y) FILTER (column_name = 'pm25') AS pm25
