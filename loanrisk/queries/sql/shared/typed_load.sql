-- The typed loan table from `parsed`, whose `exact` holds each measure as a decimal.
SELECT row_number() OVER (ORDER BY row_id) AS id,
       max(exact) FILTER (name = 'loan_amnt') AS loan_amnt,
       max(text) FILTER (name = 'term') AS term,
       max(exact) FILTER (name = 'int_rate') AS int_rate,
       max(exact) FILTER (name = 'installment') AS installment,
       max(text) FILTER (name = 'grade') AS grade,
       max(text) FILTER (name = 'emp_length') AS emp_length,
       max(text) FILTER (name = 'home_ownership') AS home_ownership,
       max(exact) FILTER (name = 'annual_inc') AS annual_inc,
       max(day) FILTER (name = 'issue_d') AS issue_d,
       max(text) FILTER (name = 'loan_status') AS loan_status
FROM parsed
WHERE file_id NOT IN (
    SELECT file_id FROM parsed WHERE bad_number OR bad_date OR (is_measure AND abs(number) >= 1e28))
GROUP BY row_id
