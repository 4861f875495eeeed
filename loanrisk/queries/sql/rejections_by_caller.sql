WITH once AS (SELECT DISTINCT * FROM ({{validated_requests}})),
counted AS (SELECT *, count(*) OVER (PARTITION BY caller_id) AS sent FROM once)
SELECT caller_id, field, count(*) AS requests, count(*) / sent AS request_share
FROM (SELECT caller_id, sent, unnest(errors) AS field FROM counted)
GROUP BY caller_id, field, sent
