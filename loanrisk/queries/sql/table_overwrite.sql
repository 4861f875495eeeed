SELECT * EXCLUDE issue_d
FROM loans
WHERE loan_amnt IS NOT NULL AND int_rate IS NOT NULL AND annual_inc IS NOT NULL
  AND loan_status IS NOT NULL
