SELECT grade, (row_number() OVER ranking)::INT AS position, score_id, loan_amnt,
       default_probability, risk_score
FROM ({{scored}})
WHERE risk_score > 50
WINDOW ranking AS (PARTITION BY grade ORDER BY default_probability DESC, loan_amnt DESC, score_id)
QUALIFY position <= 100
