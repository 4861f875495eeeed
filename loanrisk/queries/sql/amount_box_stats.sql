WITH sorted AS (
    SELECT grade, count(*) AS n, list(loan_amnt ORDER BY loan_amnt) AS amounts
    FROM ({{shown_loans}})
    WHERE loan_amnt IS NOT NULL
    GROUP BY grade
),
ranks AS (
    SELECT *,
           list_transform([0.25, 0.5, 0.75], lambda p: least(greatest(n * p::DOUBLE + 0.5, 1), n))
               AS ranks
    FROM sorted
),
quartiles AS (
    SELECT *,
           list_transform(ranks, lambda r: amounts[floor(r)::INT]
               + (r - floor(r)) * (amounts[ceil(r)::INT] - amounts[floor(r)::INT])) AS q
    FROM ranks
),
fenced AS (
    SELECT *,
           list_filter(amounts, lambda amount:
               amount BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1])) AS inside
    FROM quartiles
)
SELECT grade, n, q[1] AS q1, q[2] AS median, q[3] AS q3,
       list_min(inside) AS lower_whisker, list_max(inside) AS upper_whisker,
       n - len(inside) AS outlier_count
FROM fenced
