SELECT *, count(*) OVER (PARTITION BY upload_id, normal_name) > 1 AS collides
FROM ({{header_names}})
