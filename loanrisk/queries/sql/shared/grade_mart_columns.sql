grade,
count(*) AS loan_count,
sum(loan_amnt) AS total_exposure,
avg(loan_amnt) AS avg_loan_amount,
avg(int_rate) AS avg_interest_rate,
avg(annual_inc) AS avg_annual_income,
count(*) FILTER ({{risky}}) AS risky_loans,
((20000 * risky_loans + loan_count) // (2 * loan_count)) / 100 AS risk_rate
