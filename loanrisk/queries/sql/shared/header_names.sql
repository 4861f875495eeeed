SELECT upload_id, position::INT AS position, raw_name,
       lower(raw_name) AS lower_name,
       replace(regexp_replace(lower_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ' ', '_') AS normal_name
FROM (
    SELECT upload_id, unnest(names) AS raw_name, generate_subscripts(names, 1) AS position
    FROM (SELECT upload_id, {{cells_of_line}} AS names
          FROM (SELECT upload_id, header_line AS line FROM uploads)
          WHERE trim(line, ' ') <> '')
)
