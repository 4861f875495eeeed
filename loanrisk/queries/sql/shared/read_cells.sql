-- Each row of `cells` read as text, as a number and as a date.
SELECT *,
       CASE WHEN written NOT IN {{missing_tokens}} THEN written END AS text,
       CASE WHEN name = 'int_rate' THEN replace(text, '%', '') ELSE text END AS digits,
       CASE WHEN regexp_full_match(digits, {{number_pattern}})
             AND isfinite(try_cast(digits AS DOUBLE)) THEN try_cast(digits AS DOUBLE) END AS number,
       CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(text AS DATE)
            WHEN regexp_full_match(text, '[A-Z][a-z]{2}-[0-9]{4}')
            THEN try_strptime(text, '%b-%Y')::DATE END AS day,
       name IN ('loan_amnt', 'int_rate', 'installment', 'annual_inc') AS is_measure,
       is_measure AND text IS NOT NULL AND number IS NULL AS bad_number,
       name = 'issue_d' AND text IS NOT NULL AND day IS NULL AS bad_date
FROM cells
