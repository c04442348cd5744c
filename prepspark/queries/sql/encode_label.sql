SELECT passenger_id,
    if(sex IS NULL, NULL, dense_rank() OVER (ORDER BY sex NULLS LAST) - 1) AS sex_code,
    if(hometown IS NULL, NULL, dense_rank() OVER (ORDER BY hometown NULLS LAST) - 1) AS hometown_code,
    if(ticket IS NULL, NULL, dense_rank() OVER (ORDER BY ticket NULLS LAST) - 1) AS ticket_code,
    if(full_name IS NULL, NULL, dense_rank() OVER (ORDER BY full_name NULLS LAST) - 1) AS full_name_code
FROM passengers
