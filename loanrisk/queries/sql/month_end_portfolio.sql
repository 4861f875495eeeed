WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(changed_at))::TIMESTAMP,
                                  max(changed_at), INTERVAL 1 MONTH))::DATE AS report_month
    FROM loan_changes
),
versions AS (
    SELECT *, false AS is_deleted FROM loans UNION ALL BY NAME SELECT * FROM loan_changes
),
states AS (
    SELECT * FROM months
    JOIN versions ON changed_at IS NULL OR changed_at < report_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY report_month, id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT report_month, grade, count(*) AS loan_count, coalesce(sum(loan_amnt), 0) AS total_exposure,
       count(*) FILTER ({{risky}}) AS risky_loans, 100 * risky_loans / loan_count AS risk_rate
FROM states
WHERE NOT is_deleted
GROUP BY report_month, grade
