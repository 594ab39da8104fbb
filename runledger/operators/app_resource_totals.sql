-- Eight resource totals over each application's kept distinct stage attempts.
WITH ends AS (
  SELECT spark_app_id, min(event_time_ms) AS app_end_ms
  FROM lifecycle_events WHERE kind = 'APP_END' GROUP BY spark_app_id
), kept AS (
  SELECT DISTINCT e.*
  FROM lifecycle_events e LEFT JOIN ends USING (spark_app_id)
  WHERE ends.app_end_ms IS NULL OR e.event_time_ms <= ends.app_end_ms
), s AS (
  SELECT spark_app_id,
         CASE WHEN kind = 'STAGE_COMPLETED' THEN coalesce(metrics.executor_run_time, 0) ELSE 0 END AS rt,
         CASE WHEN kind = 'STAGE_COMPLETED' THEN coalesce(metrics.executor_cpu_time, 0) ELSE 0 END AS cpu,
         CASE WHEN kind = 'STAGE_COMPLETED' THEN coalesce(metrics.input_bytes, 0) ELSE 0 END AS inb,
         CASE WHEN kind = 'STAGE_COMPLETED' THEN coalesce(metrics.output_bytes, 0) ELSE 0 END AS outb,
         CASE WHEN kind = 'STAGE_COMPLETED' THEN coalesce(metrics.shuffle_read_bytes, 0) ELSE 0 END AS srb,
         CASE WHEN kind = 'STAGE_COMPLETED' THEN coalesce(metrics.shuffle_write_bytes, 0) ELSE 0 END AS swb,
         CASE WHEN kind = 'STAGE_COMPLETED' THEN coalesce(metrics.memory_spilled, 0) ELSE 0 END AS ms,
         CASE WHEN kind = 'STAGE_COMPLETED' THEN coalesce(metrics.disk_spilled, 0) ELSE 0 END AS ds
  FROM kept
)
SELECT spark_app_id,
       CAST(sum(rt) AS BIGINT) AS total_executor_run_time,
       CAST(sum(cpu) AS BIGINT) AS total_executor_cpu_time,
       CAST(sum(inb) AS BIGINT) AS total_input_bytes,
       CAST(sum(outb) AS BIGINT) AS total_output_bytes,
       CAST(sum(srb) AS BIGINT) AS total_shuffle_read_bytes,
       CAST(sum(swb) AS BIGINT) AS total_shuffle_write_bytes,
       CAST(sum(ms) AS BIGINT) AS total_memory_spilled,
       CAST(sum(ds) AS BIGINT) AS total_disk_spilled
FROM s GROUP BY spark_app_id
