SELECT row_id, file_id,
       CASE WHEN COLUMNS(* EXCLUDE (row_id, file_id)) NOT IN {{missing_tokens}}
            THEN COLUMNS(* EXCLUDE (row_id, file_id)) END
FROM raw_loans
