WITH
-- include: upload_cells
,
charted AS (SELECT upload_id AS phase, column_no AS column_name, x, 1 AS weight FROM cells),
-- include: histograms
SELECT phase AS upload_id, column_name AS column_no, bin_no, left_edge, value_count, height FROM histograms
