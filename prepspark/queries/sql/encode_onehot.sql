WITH
levels AS (
    SELECT list_sort(list_distinct(list(port))) AS ports, list_sort(list_distinct(list(occupation))) AS occupations
    FROM passengers
)
SELECT passenger_id,
    list_transform(ports, lambda p: (p IS NOT DISTINCT FROM port)::INT)
        || list_transform(occupations, lambda o: (o IS NOT DISTINCT FROM occupation)::INT) AS flags,
    list_filter(['port_' || port, 'occupation_' || occupation], lambda name: name IS NOT NULL) AS hot_columns
FROM passengers, levels
