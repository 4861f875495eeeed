SELECT 'dim_grade' AS table_name, count(DISTINCT grade) AS row_count FROM loans
UNION ALL SELECT 'dim_home_ownership', count(DISTINCT home_ownership) FROM loans
UNION ALL SELECT 'dim_loan_status', count(DISTINCT loan_status) FROM loans
UNION ALL SELECT 'fact_loans_warehouse', count(*) FROM loans
UNION ALL SELECT 'mart_portfolio_kpis', 1
UNION ALL SELECT 'mart_risk_by_grade', count(*) FROM (SELECT DISTINCT grade FROM loans)
UNION ALL SELECT 'mart_status_distribution', count(*) FROM (SELECT DISTINCT loan_status FROM loans)
ORDER BY table_name
