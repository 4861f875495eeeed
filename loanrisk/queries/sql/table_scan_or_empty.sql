SELECT 'fact_loans' AS table_name, true AS found, count(*) AS row_count, 11 AS column_count
FROM loans
UNION ALL
SELECT 'loan_risk_scores', false, 0, 10
