SELECT grade, count(*) AS mart_count,
       count(*) FILTER (hidden) AS hidden_loans,
       count(*) FILTER (NOT hidden AND loan_amnt IS NULL) AS amountless_loans,
       count(loan_amnt) FILTER (NOT hidden) AS dashboard_count,
       100 * count(*) FILTER (risky) / mart_count AS mart_risk_rate,
       100 * count(*) FILTER (risky AND NOT hidden) / nullif(dashboard_count, 0)
           AS dashboard_risk_rate
FROM (SELECT *, grade IS NULL OR loan_status IS NULL AS hidden, {{risky}} AS risky FROM loans)
GROUP BY grade
