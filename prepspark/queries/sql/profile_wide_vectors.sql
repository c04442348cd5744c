WITH
elements AS (SELECT band_no::INT AS band_no, bands[band_no]::DOUBLE AS raw FROM spectra,
    range(1, 257) AS numbers (band_no)),
finite AS (SELECT band_no, CASE WHEN isfinite(raw) THEN raw END AS x FROM elements)
SELECT band_no, count(x) AS value_count, count(*) - count(x) AS missing_count, favg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM finite GROUP BY band_no
