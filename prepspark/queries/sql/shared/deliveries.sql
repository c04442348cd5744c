-- The passenger batches with null for NaN and infinity.
deliveries AS (
    SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age, CASE WHEN isfinite(fare) THEN fare END AS fare)
    FROM passenger_batches
)
