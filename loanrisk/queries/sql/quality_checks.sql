SELECT 'loans_not_empty' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM loans
UNION ALL SELECT 'amount_positive', count(*), count(*) = 0 FROM loans WHERE loan_amnt <= 0
UNION ALL SELECT 'rate_positive', count(*), count(*) = 0 FROM loans WHERE int_rate <= 0
UNION ALL SELECT 'scores_exist', count(*), count(*) > 0 FROM past_scores
