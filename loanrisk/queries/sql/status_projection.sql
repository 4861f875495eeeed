WITH RECURSIVE shares AS (
    SELECT from_status, to_status, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
    FROM ({{status_moves}})
    GROUP BY from_status, to_status
),
start AS (
    SELECT loan_status, sum(held)::DOUBLE AS held
    FROM (SELECT loan_status, 1 AS held FROM loans WHERE loan_status IS NOT NULL
          UNION ALL SELECT unnest([from_status, to_status]), 0 FROM shares)
    GROUP BY loan_status
),
chain AS (
    SELECT * FROM (
        SELECT * FROM shares
        UNION ALL
        SELECT loan_status, loan_status, (loan_status NOT IN (SELECT from_status FROM shares))::INT
        FROM start)
),
projection AS (
    SELECT 0 AS step, loan_status, held AS expected_loans FROM start
    UNION ALL
    SELECT step + 1, to_status, sum(expected_loans * share)
    FROM projection JOIN chain ON loan_status = from_status
    WHERE step < 12
    GROUP BY step, to_status
)
SELECT * FROM projection
