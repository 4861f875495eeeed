SELECT selection_id, loan_status, count(*) AS loan_count,
       (row_number() OVER (PARTITION BY selection_id ORDER BY count(*) DESC, loan_status))::INT
           AS position
FROM ({{selected_loans}})
GROUP BY selection_id, loan_status
