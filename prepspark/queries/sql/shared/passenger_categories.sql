-- How often each value occurs in each text column of the passengers, with its rank and its sorted code.
categories AS (
    SELECT column_name, category, count(*) AS value_count,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT AS place,
        row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
    FROM (
        UNPIVOT (SELECT full_name, sex, ticket, cabin, port, hometown, occupation, remarks FROM passengers)
        ON COLUMNS(*) INTO NAME column_name VALUE category
    )
    GROUP BY column_name, category
)
