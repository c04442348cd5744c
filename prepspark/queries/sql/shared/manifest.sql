csv_lines AS (SELECT * FROM manifest_lines),
-- include: csv_records
,
judged_lines AS (
    SELECT *, CASE
        WHEN entries[1] IS NOT NULL AND integers[1] IS NULL THEN 'passenger_id'
        WHEN entries[2] IS NOT NULL AND integers[2] IS NULL THEN 'survived'
        WHEN entries[3] IS NOT NULL AND integers[3] IS NULL THEN 'travel_class'
        WHEN entries[6] IS NOT NULL AND numbers[6] IS NULL THEN 'age'
        WHEN entries[7] IS NOT NULL AND integers[7] IS NULL THEN 'siblings'
        WHEN entries[8] IS NOT NULL AND integers[8] IS NULL THEN 'parents'
        WHEN entries[10] IS NOT NULL AND numbers[10] IS NULL THEN 'fare'
    END AS misfit, CASE
        WHEN line_text = 'passenger_id,survived,travel_class,full_name,sex,age,siblings,parents,ticket,fare,cabin,port'
            THEN 'header'
        WHEN is_empty THEN 'empty'
        WHEN fields IS NULL THEN 'broken'
        WHEN len(fields) > 12 THEN 'overlong'
        WHEN misfit IS NOT NULL THEN 'bad_value'
        ELSE 'ok'
    END AS status
    FROM csv_records
),
manifest AS (
    SELECT line_id, integers[1] AS passenger_id, integers[2] AS survived, integers[3] AS travel_class,
        entries[4] AS full_name, entries[5] AS sex, numbers[6] AS age, integers[7] AS siblings, integers[8] AS parents,
        entries[9] AS ticket, numbers[10] AS fare, entries[11] AS cabin, entries[12] AS port
    FROM judged_lines WHERE status = 'ok'
)
