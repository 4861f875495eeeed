SELECT score_id, risk_score,
       round_even(default_probability * 10000, 0) / 10000 AS rounded_probability,
       risk_segment AS batch_segment,
       CASE WHEN risk_score < 20 THEN 'Low Risk'
            WHEN risk_score < 50 THEN 'Medium Risk'
            ELSE 'High Risk' END AS application_segment,
       risk_score IN (20, 50) AS rules_differ
FROM ({{scored}})
