-- Per UTC day and stage name: executions, mean run time, shuffle read, memory spilled.
SELECT CAST(created_at AS DATE) AS day, stage_name, count(*) AS execution_count,
       avg(executor_run_time) AS avg_run_time,
       CAST(sum(shuffle_read_bytes) AS BIGINT) AS total_shuffle_read,
       CAST(sum(memory_spilled) AS BIGINT) AS total_memory_spilled
FROM spark_stage_metrics WHERE created_at IS NOT NULL
GROUP BY 1, 2
