SELECT coalesce(risk_segment, 'All') AS risk_segment, count(*) AS loan_count,
       avg(risk_score) AS avg_risk_score,
       100 * avg(default_probability) AS avg_default_probability_pct,
       count(*) FILTER (risk_score > 50) AS high_risk_loans
FROM ({{scored}}) scored
GROUP BY ROLLUP (scored.risk_segment)
