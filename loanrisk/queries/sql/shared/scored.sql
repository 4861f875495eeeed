SELECT *,
       round_even(default_probability * 100 * 100, 0) / 100 AS risk_score,
       CASE WHEN risk_score <= 20 THEN 'Low Risk'
            WHEN risk_score <= 50 THEN 'Medium Risk'
            ELSE 'High Risk' END AS risk_segment,
       {{risky}} AS risky
FROM past_scores
