WITH
-- include: people
,
missing AS (
    SELECT ['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#NA', '#N/A',
        '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS tokens
)
SELECT people.* REPLACE (
    if(full_name IN tokens, NULL, full_name) AS full_name, if(sex IN tokens, NULL, sex) AS sex,
    if(ticket IN tokens, NULL, ticket) AS ticket, if(cabin IN tokens, NULL, cabin) AS cabin,
    if(port IN tokens, NULL, port) AS port, if(hometown IN tokens, NULL, hometown) AS hometown,
    if(occupation IN tokens, NULL, occupation) AS occupation, if(remarks IN tokens, NULL, remarks) AS remarks)
FROM people, missing
