SELECT id, 'amount_positive' AS check_name, loan_amnt AS bad_value, grade, loan_status
FROM loans WHERE loan_amnt <= 0
UNION ALL
SELECT id, 'rate_positive', int_rate, grade, loan_status FROM loans WHERE int_rate <= 0
