-- Each line_text of `csv_lines` with its unquoted `fields`, null if broken, and those as `entries`, null if missing.
csv_records AS (
    SELECT *, trim(line_text, ' ') = '' AS is_empty,
        CASE WHEN regexp_full_match(line_text || ',', '(?s)(("([^"]|"")*"|[^",][^,]*|),)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '(?s)("(?:[^"]|"")*"|[^",][^,]*|),', 1),
            lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        ) END AS fields,
        list_transform(fields, lambda f: if(f IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL',
            'None', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, f))
                AS entries,
        list_transform(entries, lambda f:
            CASE WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') THEN try_cast(f AS BIGINT) END) AS integers,
        list_transform(entries, lambda f:
            CASE WHEN regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END) AS numbers
    FROM csv_lines
)
