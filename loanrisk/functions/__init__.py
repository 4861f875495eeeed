"""Column expressions for parsing fields, classifying loan statuses and scoring risk."""
