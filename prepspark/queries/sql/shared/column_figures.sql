-- Each value x beside the statistics of its column; the source follows this text.
SELECT *,
    count(*) OVER (PARTITION BY column_name) AS all_rows,
    count(x) OVER (PARTITION BY column_name) AS n,
    min(x) OVER (PARTITION BY column_name) AS lo,
    max(x) OVER (PARTITION BY column_name) AS hi,
    if(lo = hi, lo, favg(x) OVER (PARTITION BY column_name)) AS mean,
    if(lo = hi, 0, stddev_pop(x) OVER (PARTITION BY column_name)) AS deviation,
    if(lo = hi OR n < 3, 0, skewness(x) OVER (PARTITION BY column_name)) AS skew,
    quantile_cont(x, 0.25) OVER (PARTITION BY column_name) AS q1,
    quantile_cont(x, 0.5) OVER (PARTITION BY column_name) AS med,
    quantile_cont(x, 0.75) OVER (PARTITION BY column_name) AS q3,
    round((q1 - 1.5 * (q3 - q1))::DECIMAL(38, 9), 4)::DOUBLE AS lower_bound,
    round((q3 + 1.5 * (q3 - q1))::DECIMAL(38, 9), 4)::DOUBLE AS upper_bound,
    coalesce(x < q1 - 1.5 * (q3 - q1) - 1e-9 OR x > q3 + 1.5 * (q3 - q1) + 1e-9, false) AS is_outlier,
    coalesce(x < lower_bound OR x > upper_bound, false) AS out_of_bounds,
    CASE WHEN x < lower_bound THEN lower_bound WHEN x > upper_bound THEN upper_bound ELSE x END AS clipped,
    ln(if(lo > 0, x, x - lo + 1)) AS logged,
    (x - mean) / if(deviation = 0, 1, deviation) AS standardised,
    (x - lo) / if(hi = lo, 1, hi - lo) AS ranged,
    (x - med) / if(q3 = q1, 1, q3 - q1) AS robust
