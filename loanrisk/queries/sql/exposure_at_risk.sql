SELECT grade, risk_segment, count(*) AS loan_count, sum(loan_amnt) AS total_exposure,
       sum(loan_amnt * default_probability) AS weighted_exposure,
       coalesce(sum(loan_amnt) FILTER (risky), 0) AS risky_exposure
FROM ({{scored}})
GROUP BY grade, risk_segment
