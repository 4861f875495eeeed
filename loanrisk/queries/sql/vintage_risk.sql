WITH vintages AS (
    SELECT date_trunc('month', issue_d)::DATE AS issue_month, grade, count(*) AS loan_count,
           coalesce(sum(loan_amnt), 0) AS total_exposure,
           count(*) FILTER ({{risky}}) AS risky_loans
    FROM loans
    WHERE issue_d IS NOT NULL
    GROUP BY issue_month, grade
)
SELECT *, 100 * risky_loans / loan_count AS risk_rate,
       100 * sum(risky_loans) OVER last_year / sum(loan_count) OVER last_year AS trailing_risk_rate,
       sum(total_exposure) OVER (PARTITION BY grade ORDER BY issue_month) AS cumulative_exposure
FROM vintages
WINDOW last_year AS (PARTITION BY grade ORDER BY issue_month RANGE INTERVAL 11 MONTHS PRECEDING)
