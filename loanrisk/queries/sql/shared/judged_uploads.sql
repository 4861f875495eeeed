-- Defines `verdicts`, one per upload, and `loaded`, the loans of the accepted ones.
cells AS ({{upload_cells}}),
parsed AS ({{read_cells}}),
headers AS (
    SELECT upload_id,
           list(normal_name) AS names,
           ['loan_amnt', 'term', 'int_rate', 'installment', 'grade', 'emp_length',
            'home_ownership', 'annual_inc', 'loan_status'] AS required
    FROM uploads LEFT JOIN ({{header_names}}) USING (upload_id)
    GROUP BY upload_id
),
verdicts AS (
    SELECT upload_id,
           list_filter(required, lambda name: NOT list_contains(names, name)) AS missing_columns,
           CASE WHEN len(missing_columns) > 0 THEN 'missing_columns'
                WHEN len(list_filter(names, lambda name: list_contains(required, name))) > 9
                THEN 'repeated_column'
                WHEN upload_id IN (SELECT file_id FROM parsed
                                   WHERE name = 'int_rate' AND bad_number)
                THEN 'bad_rate'
                ELSE 'accepted' END AS verdict
    FROM headers
),
loaded AS (
    SELECT row_id AS line_id, file_id AS upload_id, {{loaded_columns}}
    FROM parsed
    WHERE file_id IN (SELECT upload_id FROM verdicts WHERE verdict = 'accepted')
    GROUP BY row_id, file_id
    HAVING loan_amnt IS NOT NULL AND int_rate IS NOT NULL AND annual_inc IS NOT NULL
       AND loan_status IS NOT NULL
)
