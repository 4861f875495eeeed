WITH valid AS ({{valid_requests}}),
known AS (
    SELECT feature, value FROM ({{examples}})
    UNPIVOT (value FOR feature IN (grade, home_ownership, term))
),
sent AS (SELECT * FROM valid UNPIVOT (value FOR feature IN (grade, home_ownership, term)))
SELECT feature, value, count(*) AS requests, count(DISTINCT caller_id) AS callers,
       min(received_at) AS first_seen, count(*) / (SELECT count(*) FROM valid) AS request_share
FROM sent ANTI JOIN known USING (feature, value)
GROUP BY feature, value
