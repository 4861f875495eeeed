SELECT {{grade_mart_columns}} FROM loans GROUP BY grade
