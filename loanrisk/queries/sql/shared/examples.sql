SELECT id, {{features}}, {{risky}}::INT AS default_flag
FROM loans
WHERE loan_amnt IS NOT NULL AND int_rate IS NOT NULL AND installment IS NOT NULL
  AND annual_inc IS NOT NULL AND grade IS NOT NULL AND home_ownership IS NOT NULL
  AND term IS NOT NULL
