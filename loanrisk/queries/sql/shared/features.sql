loan_amnt, int_rate, installment, annual_inc, grade, home_ownership, term
