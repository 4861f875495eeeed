SELECT line_id, upload_id, {{cells_of_line}} AS cells
FROM (SELECT line_id, upload_id, csv_line AS line FROM upload_lines)
WHERE trim(line, ' ') <> '' AND upload_id IN (SELECT upload_id FROM uploads)
