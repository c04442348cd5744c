-- Twelve bins for each column_name and phase of `charted`, which has values x and their weights.
spans AS (
    SELECT column_name, phase, if(min(x) = max(x), min(x) - 0.5, min(x)) AS first_edge,
        if(min(x) = max(x), 1, max(x) - min(x)) / 12 AS width
    FROM charted WHERE x IS NOT NULL GROUP BY ALL
),
edges AS (
    SELECT *, first_edge + (bin_no - 1) * width AS left_edge, first_edge + bin_no * width AS right_edge
    FROM (SELECT *, unnest(range(1, 13))::INT AS bin_no FROM spans)
),
bins AS (
    SELECT e.column_name, e.phase, bin_no, left_edge, coalesce(sum(weight), 0)::BIGINT AS value_count
    FROM edges e LEFT JOIN charted c ON e.column_name = c.column_name AND e.phase = c.phase
        AND x >= left_edge - 1e-9 AND x < if(bin_no = 12, 'inf'::DOUBLE, right_edge - 1e-9)
    GROUP BY ALL
),
histograms AS (
    SELECT * EXCLUDE (peak), (20000 * value_count + peak) // (2 * peak) / 10000 AS height
    FROM (SELECT *, max(value_count) OVER (PARTITION BY column_name, phase) AS peak FROM bins)
)
