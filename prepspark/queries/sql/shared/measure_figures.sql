-- include: measures
,
figures AS (
-- include: column_figures
    FROM measures
)
