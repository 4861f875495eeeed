SELECT row_id,
       CASE WHEN COLUMNS(* EXCLUDE row_id) NOT IN {{missing_tokens}}
            THEN COLUMNS(* EXCLUDE row_id) END
FROM (SELECT * EXCLUDE issue_d FROM (SELECT row_id, {{loan_columns}} FROM raw_loans))
ORDER BY row_id
LIMIT 500000
