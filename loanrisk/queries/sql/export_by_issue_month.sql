SELECT date_trunc('month', issue_d)::DATE AS issue_month,
       count(*) AS loan_count, sum(loan_amnt) AS total_exposure,
       min(id) AS min_id, max(id) AS max_id
FROM loans
GROUP BY issue_month
