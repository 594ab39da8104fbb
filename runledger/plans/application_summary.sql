-- Applications recorded in the last hour, with seconds and MiB.
SELECT spark_app_id, app_name,
       CAST(duration_ms AS DOUBLE) / 1000.0 AS duration_sec,
       total_jobs, total_stages,
       CAST(total_input_bytes AS DOUBLE) / 1048576.0 AS input_mb,
       CAST(total_shuffle_read_bytes AS DOUBLE) / 1048576.0 AS shuffle_read_mb,
       created_at
FROM spark_application_metrics
WHERE created_at > CAST(current_timestamp AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 1 HOUR
