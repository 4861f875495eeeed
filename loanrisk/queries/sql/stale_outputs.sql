WITH successes AS (SELECT * FROM run_logs WHERE status = 'SUCCESS' AND run_timestamp IS NOT NULL),
waits AS (
    SELECT id AS ingest_id, downstream_job, run_timestamp AS loaded_at,
           (SELECT min(run_timestamp) FROM successes later
            WHERE later.job_name = downstream_job AND later.run_timestamp >= loads.run_timestamp)
               AS refreshed_at
    FROM successes loads, (VALUES ('warehouse'), ('train'), ('score')) jobs(downstream_job)
    WHERE job_name = 'ingest'
)
SELECT *, (epoch_us(refreshed_at) - epoch_us(loaded_at)) // 1000000 AS stale_seconds FROM waits
