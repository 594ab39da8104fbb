-- One 17-column record per ended application.
WITH ends AS (
  SELECT spark_app_id, min(event_time_ms) AS app_end_ms
  FROM lifecycle_events WHERE kind = 'APP_END' GROUP BY spark_app_id
), kept AS (
  SELECT DISTINCT e.*
  FROM lifecycle_events e LEFT JOIN ends USING (spark_app_id)
  WHERE ends.app_end_ms IS NULL OR e.event_time_ms <= ends.app_end_ms
), starts AS (
  SELECT spark_app_id, event_time_ms,
         coalesce(replace(replace(app_name, chr(10), ' '), chr(13), ''), 'unknown') AS name
  FROM kept WHERE kind = 'APP_START'
), latest AS (
  SELECT spark_app_id, max(event_time_ms) AS t FROM starts GROUP BY spark_app_id
), ctx AS (
  SELECT s.spark_app_id, s.event_time_ms AS t, min(s.name) AS name
  FROM starts s JOIN latest l ON s.spark_app_id = l.spark_app_id AND s.event_time_ms = l.t
  GROUP BY s.spark_app_id, s.event_time_ms
), fold AS (
  SELECT spark_app_id,
         count(*) FILTER (WHERE kind = 'JOB_START') AS total_jobs,
         count(*) FILTER (WHERE kind = 'STAGE_COMPLETED') AS total_stages,
         CAST(coalesce(sum(coalesce(metrics.executor_run_time, 0)) FILTER (WHERE kind = 'STAGE_COMPLETED'), 0) AS BIGINT) AS total_executor_run_time,
         CAST(coalesce(sum(coalesce(metrics.executor_cpu_time, 0)) FILTER (WHERE kind = 'STAGE_COMPLETED'), 0) AS BIGINT) AS total_executor_cpu_time,
         CAST(coalesce(sum(coalesce(metrics.input_bytes, 0)) FILTER (WHERE kind = 'STAGE_COMPLETED'), 0) AS BIGINT) AS total_input_bytes,
         CAST(coalesce(sum(coalesce(metrics.output_bytes, 0)) FILTER (WHERE kind = 'STAGE_COMPLETED'), 0) AS BIGINT) AS total_output_bytes,
         CAST(coalesce(sum(coalesce(metrics.shuffle_read_bytes, 0)) FILTER (WHERE kind = 'STAGE_COMPLETED'), 0) AS BIGINT) AS total_shuffle_read_bytes,
         CAST(coalesce(sum(coalesce(metrics.shuffle_write_bytes, 0)) FILTER (WHERE kind = 'STAGE_COMPLETED'), 0) AS BIGINT) AS total_shuffle_write_bytes,
         CAST(coalesce(sum(coalesce(metrics.memory_spilled, 0)) FILTER (WHERE kind = 'STAGE_COMPLETED'), 0) AS BIGINT) AS total_memory_spilled,
         CAST(coalesce(sum(coalesce(metrics.disk_spilled, 0)) FILTER (WHERE kind = 'STAGE_COMPLETED'), 0) AS BIGINT) AS total_disk_spilled
  FROM kept GROUP BY spark_app_id
)
SELECT f.spark_app_id,
       coalesce(c.name, 'unknown') AS app_name,
       epoch_ms(coalesce(c.t, 0)) AS start_time,
       epoch_ms(e.app_end_ms) AS end_time,
       CASE WHEN coalesce(c.t, 0) > 0 THEN e.app_end_ms - c.t ELSE 0 END AS duration_ms,
       f.total_jobs, f.total_stages,
       f.total_executor_run_time, f.total_executor_cpu_time, f.total_input_bytes, f.total_output_bytes,
       f.total_shuffle_read_bytes, f.total_shuffle_write_bytes, f.total_memory_spilled, f.total_disk_spilled,
       true AS success_flag,
       epoch_ms(e.app_end_ms) AS created_at
FROM fold f JOIN ends e USING (spark_app_id) LEFT JOIN ctx c USING (spark_app_id)
