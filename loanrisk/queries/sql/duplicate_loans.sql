SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS copies, grade,
       loan_amnt * (count(*) - 1) AS excess_exposure
FROM loans
GROUP BY {{loan_columns}}
HAVING count(*) > 1
