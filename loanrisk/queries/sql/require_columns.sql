WITH {{judged_uploads}}
SELECT upload_id, verdict, missing_columns,
       (SELECT count(*) FROM ({{upload_records}}) r WHERE r.upload_id = v.upload_id) AS lines_read,
       (SELECT count(*) FROM loaded l WHERE l.upload_id = v.upload_id) AS lines_loaded
FROM verdicts v
