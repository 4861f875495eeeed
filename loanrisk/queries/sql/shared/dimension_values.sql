SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY value) AS value_id
FROM (SELECT DISTINCT dimension, value
      FROM loans UNPIVOT (value FOR dimension IN (grade, home_ownership, loan_status)))
