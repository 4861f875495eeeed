SELECT selection_id, (row_number() OVER ranking)::INT AS position, * EXCLUDE selection_id
FROM ({{segments}})
WINDOW ranking AS (PARTITION BY selection_id
                   ORDER BY risk_rate DESC NULLS LAST, total_exposure DESC, grade, home_ownership)
QUALIFY position <= 20
