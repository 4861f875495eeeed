WITH cells AS ({{upload_cells}}),
parsed AS (
    SELECT *,
           CASE WHEN NOT (name = 'int_rate' AND number = 0 AND text = digits)
                THEN try_cast(digits AS DECIMAL(38, 10)) END AS exact
    FROM ({{read_cells}})
)
{{typed_load}}
