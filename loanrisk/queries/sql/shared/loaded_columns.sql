max(number) FILTER (name = 'loan_amnt') AS loan_amnt,
max(text) FILTER (name = 'term') AS term,
max(number) FILTER (name = 'int_rate') AS int_rate,
max(number) FILTER (name = 'installment') AS installment,
max(text) FILTER (name = 'grade') AS grade,
max(text) FILTER (name = 'emp_length') AS emp_length,
max(text) FILTER (name = 'home_ownership') AS home_ownership,
max(number) FILTER (name = 'annual_inc') AS annual_inc,
max(text) FILTER (name = 'loan_status') AS loan_status
