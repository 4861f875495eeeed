WITH bounds AS (SELECT min(changed_at) AS first_change, max(changed_at) AS last_change FROM loan_changes),
exits AS (
    SELECT id, changed_at, NOT is_deleted AND {{risky}} AS turned
    FROM loan_changes
    WHERE is_deleted OR loan_status = 'Fully Paid' OR {{risky}}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at, change_id) = 1
),
watched AS (
    SELECT grade, coalesce(turned, false) AS turned,
           greatest(date_diff('month', issue_d, first_change), 0) AS first_age,
           date_diff('month', issue_d, coalesce(changed_at, last_change)) AS last_age
    FROM loans LEFT JOIN exits USING (id), bounds
    WHERE NOT {{risky}} AND loan_status IS DISTINCT FROM 'Fully Paid'
),
ages AS (
    SELECT grade, age_months::INT AS age_months, count(*) AS at_risk,
           count(*) FILTER (turned AND age_months = last_age) AS turned_risky
    FROM (SELECT *, unnest(generate_series(first_age, last_age)) AS age_months FROM watched)
    GROUP BY ALL
)
SELECT *, product(1 - turned_risky / at_risk) OVER (PARTITION BY grade ORDER BY age_months) AS survival
FROM ages
