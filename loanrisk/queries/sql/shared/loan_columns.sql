loan_amnt, term, int_rate, installment, grade, emp_length, home_ownership, annual_inc, issue_d,
loan_status
