WITH
-- include: readings
,
filled AS (
    SELECT reading_id, station_id, wind_dir, temp_avg, coalesce(pressure, median(pressure) OVER ()) AS pressure,
        coalesce(rain, median(rain) OVER ()) AS rain
    FROM readings WHERE temp_avg IS NOT NULL
),
quartiles AS (SELECT quantile_cont(pressure, 0.25) AS q1, quantile_cont(pressure, 0.75) AS q3 FROM filled),
kept AS (
    SELECT filled.* FROM filled, quartiles
    WHERE pressure BETWEEN round(q1 - 1.5 * (q3 - q1), 4) AND round(q3 + 1.5 * (q3 - q1), 4)
),
fitted AS (
    SELECT quantile_cont(temp_avg, [0.25, 0.5, 0.75]) AS t, quantile_cont(pressure, [0.25, 0.5, 0.75]) AS p,
        min(rain) AS driest, list_sort(list_distinct(list(wind_dir))) AS directions
    FROM kept
)
SELECT reading_id, station_id, list_position(directions, wind_dir) - 1 AS wind_dir,
    (temp_avg - t[2]) / if(t[3] = t[1], 1, t[3] - t[1]) AS temp_avg,
    (pressure - p[2]) / if(p[3] = p[1], 1, p[3] - p[1]) AS pressure, ln(if(driest > 0, rain, rain - driest + 1)) AS rain
FROM kept, fitted
