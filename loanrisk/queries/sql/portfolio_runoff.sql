WITH paying AS (
    SELECT grade, issue_d, int_rate / 1200 AS rate,
           CASE trim(term, ' ') WHEN '36 months' THEN 36 WHEN '60 months' THEN 60 END AS payments,
           loan_amnt * rate / (1 - pow(1 + rate, -payments)) AS payment
    FROM loans
    WHERE loan_status = 'Current' AND issue_d IS NOT NULL AND loan_amnt > 0 AND int_rate > 0
),
schedule AS (
    SELECT grade, rate, payment,
           (date_trunc('month', issue_d) + to_months(number::INT))::DATE AS payment_month,
           payment * (1 - pow(1 + rate, number - 1 - payments)) / rate AS balance
    FROM (SELECT *, unnest(generate_series(1, payments)) AS number FROM paying)
)
SELECT payment_month, grade, count(*) AS loans_paying, sum(balance) AS opening_balance,
       sum(balance * rate) AS interest_due, sum(payment - balance * rate) AS principal_due
FROM schedule
WHERE payment_month >= DATE '2024-01-01'
GROUP BY ALL
