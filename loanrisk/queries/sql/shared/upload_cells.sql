-- One row per uploaded line and distinct header name.
SELECT line_id AS row_id, upload_id AS file_id, normal_name AS name, cells[position] AS written
FROM ({{upload_records}})
JOIN (SELECT upload_id, normal_name, min(position) AS position FROM ({{header_names}}) GROUP BY ALL)
USING (upload_id)
