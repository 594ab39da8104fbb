-- Stored stage attempts rolled up to their jobs.
SELECT spark_app_id, spark_job_id, count(DISTINCT stage_id) AS stages, count(*) AS attempts,
       count(*) FILTER (WHERE stage_attempt > 0) AS retried_attempts,
       CAST(sum(coalesce(num_tasks, 0)) AS BIGINT) AS tasks,
       CAST(sum(coalesce(executor_run_time, 0)) AS BIGINT) AS run_time_ms,
       CAST(sum(coalesce(executor_cpu_time, 0)) AS BIGINT) AS cpu_ns,
       CAST(sum(coalesce(shuffle_read_bytes, 0)) AS BIGINT) AS shuffle_read_bytes,
       CAST(sum(coalesce(shuffle_write_bytes, 0)) AS BIGINT) AS shuffle_write_bytes,
       CAST(sum(coalesce(memory_spilled, 0) + coalesce(disk_spilled, 0)) AS BIGINT) AS spilled_bytes
FROM (SELECT DISTINCT * FROM spark_stage_metrics)
WHERE spark_app_id IS NOT NULL AND spark_job_id IS NOT NULL
GROUP BY 1, 2
