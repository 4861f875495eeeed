SELECT grade, home_ownership, loan_status, term,
       count(*) AS loan_count, sum(loan_amnt) AS total_exposure,
       sum(installment) AS total_installment, avg(int_rate) AS avg_interest_rate
FROM loans
GROUP BY ALL
