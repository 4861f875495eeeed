WITH ranked AS (
    SELECT *,
           1 + 10 * (row_number() OVER (ORDER BY default_probability DESC, score_id) - 1)
               // count(*) OVER () AS tenth
    FROM ({{scored}})
),
deciles AS (
    SELECT tenth::INT AS decile, count(*) AS loan_count, count(*) FILTER (risky) AS risky_loans,
           avg(default_probability) AS avg_probability, risky_loans / loan_count AS observed_rate
    FROM ranked
    GROUP BY tenth
)
SELECT *,
       sum(risky_loans) OVER (ORDER BY decile) / nullif(sum(risky_loans) OVER (), 0)
           AS captured_share,
       observed_rate / nullif(sum(risky_loans) OVER () / sum(loan_count) OVER (), 0) AS lift
FROM deciles
