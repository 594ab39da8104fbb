-- Jobs recorded in the last hour, per status.
SELECT status, count(*) AS job_count, avg(duration_ms) AS avg_duration_ms
FROM spark_job_metrics
WHERE created_at > CAST(current_timestamp AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 1 HOUR
GROUP BY status
