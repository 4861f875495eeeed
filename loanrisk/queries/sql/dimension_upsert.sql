WITH known AS ({{dimension_values}}),
arrivals AS (
    SELECT dimension, value, min(change_id) AS first_change
    FROM loan_changes UNPIVOT (value FOR dimension IN (grade, home_ownership, loan_status))
    WHERE NOT is_deleted
    GROUP BY dimension, value
)
SELECT *, false AS is_new FROM known
UNION ALL
SELECT dimension, value,
       (SELECT count(*) FROM known WHERE known.dimension = arrivals.dimension)
           + row_number() OVER (PARTITION BY dimension ORDER BY first_change),
       true
FROM arrivals ANTI JOIN known USING (dimension, value)
