SELECT dimension AS filter_name, value, value_id::INT AS position
FROM ({{dimension_values}})
WHERE dimension IN ('grade', 'loan_status')
