-- Stage names of stage attempts recorded in the last hour, slowest first.
SELECT stage_name, count(*) AS execution_count, avg(executor_run_time) AS avg_run_time,
       CAST(sum(shuffle_read_bytes) AS BIGINT) AS total_shuffle_read,
       CAST(sum(memory_spilled) AS BIGINT) AS total_memory_spilled
FROM spark_stage_metrics
WHERE created_at > CAST(current_timestamp AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 1 HOUR
GROUP BY stage_name
ORDER BY avg_run_time DESC NULLS LAST, stage_name ASC NULLS LAST
