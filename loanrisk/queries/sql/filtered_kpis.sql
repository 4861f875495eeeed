SELECT selection_id, count(id) AS total_loans, coalesce(sum(loan_amnt), 0) AS total_amount,
       avg(int_rate) AS avg_rate, avg(annual_inc) AS avg_income,
       coalesce(100 * count(*) FILTER ({{risky}}) / nullif(count(id), 0), 0) AS risk_rate
FROM selections LEFT JOIN ({{selected_loans}}) USING (selection_id)
GROUP BY selection_id
