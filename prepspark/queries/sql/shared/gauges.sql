-- One row per inspection and gauge, with null for NaN and infinity.
gauges AS (
    SELECT inspection_id, defect, CASE WHEN isfinite(service_hours) THEN service_hours END AS service_hours,
        column_name, column_name[2:]::INT AS place, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM inspections UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^m[0-9][0-9]$')))
),
complete_gauges AS (
    SELECT * FROM gauges QUALIFY count(x) OVER (PARTITION BY inspection_id) = 32
)
