WITH
-- include: manifest
SELECT line_id, status, if(status = 'bad_value', misfit, NULL) AS bad_field, manifest.* EXCLUDE (line_id)
FROM judged_lines LEFT JOIN manifest USING (line_id)
