SELECT CASE WHEN grouping(home_ownership) = 0 THEN 'segment'
            WHEN grouping(grade) = 0 THEN 'grade'
            WHEN grouping(loan_status) = 0 THEN 'status'
            ELSE 'total' END AS panel,
       loan_status, grade, home_ownership,
       if(grouping(grade) = 0, count(loan_amnt), count(*)) AS loan_count,
       coalesce(sum(loan_amnt), 0) AS total_exposure,
       avg(int_rate) AS avg_interest_rate,
       avg(annual_inc) AS avg_annual_income,
       count(*) FILTER ({{risky}}) AS risky_loans,
       coalesce(100 * risky_loans / nullif(loan_count, 0), if(panel = 'total', 0, NULL))
           AS risk_rate
FROM ({{shown_loans}})
GROUP BY GROUPING SETS ((), (loan_status), (grade), (grade, home_ownership))
HAVING panel <> 'segment' OR home_ownership IS NOT NULL
