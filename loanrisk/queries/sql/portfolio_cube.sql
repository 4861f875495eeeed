SELECT coalesce(nullif(concat_ws(',',
           if(grouping(grade) = 0, 'grade', NULL),
           if(grouping(home_ownership) = 0, 'home_ownership', NULL),
           if(grouping(term) = 0, 'term', NULL),
           if(grouping(emp_length) = 0, 'emp_length', NULL)), ''), 'all') AS grouped_by,
       grade, home_ownership, term, emp_length,
       count(*) AS loan_count, sum(loan_amnt) AS total_exposure, avg(int_rate) AS avg_interest_rate,
       count(*) FILTER ({{risky}}) AS risky_loans,
       100 * risky_loans / loan_count AS risk_rate
FROM loans
GROUP BY CUBE (grade, home_ownership, term, emp_length)
HAVING loan_count > 0
