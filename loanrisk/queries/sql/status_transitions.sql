SELECT from_status, to_status, count(*) AS moves, count(DISTINCT id) AS loan_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM ({{status_moves}})
GROUP BY from_status, to_status
