-- One row per cell of the raw export.
SELECT row_id, file_id, name, written
FROM raw_loans UNPIVOT INCLUDE NULLS (written FOR name IN (COLUMNS(* EXCLUDE (row_id, file_id))))
