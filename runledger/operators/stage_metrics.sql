-- Flat stage records from gated, de-duplicated lifecycle events.
WITH ends AS (
  SELECT spark_app_id, min(event_time_ms) AS app_end_ms
  FROM lifecycle_events WHERE kind = 'APP_END' GROUP BY spark_app_id
), kept AS (
  SELECT DISTINCT e.*
  FROM lifecycle_events e LEFT JOIN ends USING (spark_app_id)
  WHERE ends.app_end_ms IS NULL OR e.event_time_ms <= ends.app_end_ms
), listed AS (
  SELECT spark_app_id, job_id, unnest(stage_ids) AS stage_id FROM kept WHERE kind = 'JOB_START'
), links AS (
  SELECT spark_app_id, stage_id, min(job_id) AS spark_job_id
  FROM listed WHERE stage_id IS NOT NULL GROUP BY spark_app_id, stage_id
)
SELECT k.spark_app_id,
       CAST(l.spark_job_id AS BIGINT) AS spark_job_id,
       k.stage_id, k.stage_attempt,
       coalesce(replace(replace(k.stage_name, chr(10), ' '), chr(13), ''), 'unknown') AS stage_name,
       k.num_tasks,
       coalesce(k.metrics.executor_run_time, 0) AS executor_run_time,
       coalesce(k.metrics.executor_cpu_time, 0) AS executor_cpu_time,
       coalesce(k.metrics.input_bytes, 0) AS input_bytes,
       coalesce(k.metrics.input_records, 0) AS input_records,
       coalesce(k.metrics.output_bytes, 0) AS output_bytes,
       coalesce(k.metrics.output_records, 0) AS output_records,
       coalesce(k.metrics.shuffle_read_bytes, 0) AS shuffle_read_bytes,
       coalesce(k.metrics.shuffle_read_records, 0) AS shuffle_read_records,
       coalesce(k.metrics.shuffle_write_bytes, 0) AS shuffle_write_bytes,
       coalesce(k.metrics.shuffle_write_records, 0) AS shuffle_write_records,
       coalesce(k.metrics.memory_spilled, 0) AS memory_spilled,
       coalesce(k.metrics.disk_spilled, 0) AS disk_spilled,
       epoch_ms(k.event_time_ms) AS created_at
FROM kept k LEFT JOIN links l ON k.spark_app_id = l.spark_app_id AND k.stage_id = l.stage_id
WHERE k.kind = 'STAGE_COMPLETED'
