SELECT * FROM loans WHERE grade IS NOT NULL AND loan_status IS NOT NULL
