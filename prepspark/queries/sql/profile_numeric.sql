WITH
-- include: measure_figures
SELECT column_name, n AS value_count, round(mean, 4) AS mean_value, round(med, 4) AS median_value,
    round(stddev_samp(x), 4) AS std_value, round(lo, 4) AS min_value, round(hi, 4) AS max_value,
    if(n < 3, NULL, round(skew, 4)) AS skewness,
        if(n < 4, NULL, if(lo = hi, 0, round(kurtosis(x - mean), 4))) AS kurtosis,
    count(*) FILTER (is_outlier) AS outlier_count
FROM figures GROUP BY column_name, n, mean, med, lo, hi, skew
