SELECT line_id, upload_id,
       list_transform(range(1, width + 1),
           lambda i: CASE WHEN cells[i] NOT IN {{missing_tokens}} THEN cells[i] END) AS cells
FROM ({{upload_records}})
JOIN (SELECT upload_id, count(*) AS width FROM ({{header_names}}) GROUP BY upload_id)
USING (upload_id)
