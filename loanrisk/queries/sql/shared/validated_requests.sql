WITH objects AS (
    SELECT *,
           ['loan_amnt', 'int_rate', 'installment', 'annual_inc', 'grade', 'home_ownership', 'term']
               AS names,
           CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS object
    FROM applications
),
fields AS (
    SELECT *,
           list_transform(names[1:4], lambda name:
               CASE WHEN regexp_full_match(object ->> name, {{number_pattern}})
                     AND isfinite(try_cast(object ->> name AS DOUBLE))
                    THEN try_cast(object ->> name AS DOUBLE) END) AS numbers,
           list_transform(names[5:7], lambda name:
               CASE WHEN json_type(object, name) = 'VARCHAR' THEN object ->> name END) AS texts
    FROM objects
)
SELECT request_id, received_at, caller_id,
       CASE WHEN object IS NULL THEN ['body']
            ELSE list_filter(names[1:4], lambda name, i: numbers[i] IS NULL)
              || list_filter(names[5:7], lambda name, i: texts[i] IS NULL) END AS errors,
       len(errors) = 0 AS accepted,
       numbers[1] AS loan_amnt, numbers[2] AS int_rate, numbers[3] AS installment,
       numbers[4] AS annual_inc, texts[1] AS grade, texts[2] AS home_ownership, texts[3] AS term
FROM fields
