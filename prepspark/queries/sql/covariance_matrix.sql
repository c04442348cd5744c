WITH
elements AS (
    SELECT spectrum_id, generate_subscripts(bands, 1)::INT AS band_no, unnest(bands)::DOUBLE AS x FROM spectra
    WHERE len(bands) = 256 AND len(list_filter(bands, lambda b: isfinite(b))) = 256
),
centred AS (SELECT spectrum_id, band_no, x - favg(x) OVER (PARTITION BY band_no) AS x FROM elements),
by_band AS (SELECT band_no, list(x ORDER BY spectrum_id) AS xs FROM centred GROUP BY band_no)
SELECT a.band_no AS band_a, b.band_no AS band_b, list_dot_product(a.xs, b.xs) / nullif(len(a.xs) - 1, 0) AS covariance,
    len(a.xs) AS row_count
FROM by_band a JOIN by_band b ON a.band_no <= b.band_no
