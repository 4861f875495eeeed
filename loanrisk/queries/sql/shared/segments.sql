SELECT selection_id, grade, home_ownership,
       count(loan_amnt) AS loan_count,
       coalesce(sum(loan_amnt), 0) AS total_exposure,
       avg(int_rate) AS avg_interest_rate,
       count(*) FILTER ({{risky}}) AS risky_loans,
       100 * risky_loans / nullif(loan_count, 0) AS risk_rate
FROM ({{selected_loans}})
WHERE home_ownership IS NOT NULL
GROUP BY selection_id, grade, home_ownership
