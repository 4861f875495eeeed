SELECT changed_at::DATE AS change_date, count(*) AS changes,
       count(*) FILTER (loan_amnt <= 0) AS bad_amounts,
       count(*) FILTER (int_rate <= 0) AS bad_rates,
       bad_amounts = 0 AND bad_rates = 0 AS passed
FROM (SELECT DISTINCT * FROM loan_changes)
WHERE NOT is_deleted
GROUP BY change_date
