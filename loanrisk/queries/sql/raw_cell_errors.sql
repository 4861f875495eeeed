WITH cells AS ({{export_cells}})
SELECT row_id, name AS column_name, file_id, written AS raw_value,
       count(*) OVER (PARTITION BY file_id) AS errors_in_file
FROM ({{read_cells}})
WHERE bad_number OR bad_date
