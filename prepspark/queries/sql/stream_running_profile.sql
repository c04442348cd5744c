WITH
-- include: measure_figures
SELECT column_name, n AS value_count, count(*) - n AS missing_count, round(mean, 4) AS mean_value,
    round(stddev_samp(x), 4) AS std_value, round(lo, 4) AS min_value, round(hi, 4) AS max_value,
    if(n < 3, NULL, round(skew, 4)) AS skewness
FROM figures GROUP BY column_name, n, mean, lo, hi, skew
