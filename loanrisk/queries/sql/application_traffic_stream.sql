SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (r.accepted) AS accepted, count(*) FILTER (NOT r.accepted) AS rejected,
       coalesce(sum(loan_amnt) FILTER (r.accepted), 0) AS requested_amount
FROM (SELECT DISTINCT * FROM ({{validated_requests}})) r
GROUP BY hour_start
