-- The twenty newest stored stage attempts, monitoring columns.
SELECT spark_app_id, stage_id, stage_name, num_tasks, executor_run_time, shuffle_read_bytes,
       shuffle_write_bytes, created_at
FROM spark_stage_metrics
ORDER BY created_at DESC NULLS LAST, spark_app_id ASC NULLS LAST, stage_id ASC NULLS LAST,
         stage_attempt ASC NULLS LAST
LIMIT 20
