WITH examples AS ({{examples}}),
vocabulary AS (
    SELECT list_sort(list(DISTINCT grade)) AS grades,
           list_sort(list(DISTINCT home_ownership)) AS homes,
           list_sort(list(DISTINCT term)) AS terms
    FROM examples
),
inputs AS (
    SELECT 'loans' AS source, id AS source_id, {{features}} FROM examples
    UNION ALL
    SELECT 'past_scores', score_id, {{features}} FROM past_scores
)
SELECT source, source_id,
       list_concat(list_transform(grades, lambda value: (value = grade)::DOUBLE),
                   list_transform(homes, lambda value: (value = home_ownership)::DOUBLE),
                   list_transform(terms, lambda value: (value = term)::DOUBLE),
                   [loan_amnt, int_rate, installment, annual_inc]) AS features
FROM inputs, vocabulary
