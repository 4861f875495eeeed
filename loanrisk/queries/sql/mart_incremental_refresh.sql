SELECT {{grade_mart_columns}} FROM ({{merged_loans}}) GROUP BY grade
