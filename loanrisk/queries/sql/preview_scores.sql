SELECT score_id, {{features}}, default_probability, risk_score, risk_segment
FROM ({{scored}})
ORDER BY score_id
LIMIT 100
