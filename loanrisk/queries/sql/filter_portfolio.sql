SELECT * FROM loans WHERE grade IN ('C', 'D', 'E') AND loan_status IS NOT NULL
