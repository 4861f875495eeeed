WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY run_timestamp NULLS FIRST, id) AS n
    FROM run_logs
),
marked AS (
    SELECT *, max(if(status = 'SUCCESS', n, 0)) OVER (PARTITION BY job_name) AS last_success
    FROM numbered
)
SELECT job_name, count(*) AS entries,
       count(*) FILTER (status = 'SUCCESS') AS successes,
       count(*) FILTER (status = 'FAILED') AS failures,
       last(status ORDER BY n) AS last_status,
       max(run_timestamp) FILTER (status = 'SUCCESS') AS last_success_at,
       count(*) FILTER (status = 'FAILED' AND n > last_success) AS failures_since_success
FROM marked
GROUP BY job_name
