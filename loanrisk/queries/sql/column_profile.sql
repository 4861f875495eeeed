WITH cells AS (
    SELECT column_name, value,
           CASE WHEN column_name IN ('loan_amnt', 'int_rate', 'installment', 'annual_inc')
                THEN value::DOUBLE END AS number
    FROM (SELECT COLUMNS(* EXCLUDE id)::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({{loan_columns}}))
)
SELECT listed.column_name,
       count(cells.column_name) - count(value) AS null_count,
       count(DISTINCT number) + count(DISTINCT value) FILTER (number IS NULL) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (DESCRIBE SELECT {{loan_columns}} FROM loans) listed
LEFT JOIN cells ON cells.column_name = listed.column_name
GROUP BY listed.column_name
