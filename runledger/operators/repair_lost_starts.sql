-- The stored application table once lost starts are filled in from the start events.
WITH ends AS (
  SELECT spark_app_id, min(event_time_ms) AS app_end_ms
  FROM lifecycle_events WHERE kind = 'APP_END' GROUP BY spark_app_id
), kept AS (
  SELECT e.*
  FROM lifecycle_events e LEFT JOIN ends USING (spark_app_id)
  WHERE ends.app_end_ms IS NULL OR e.event_time_ms <= ends.app_end_ms
), starts AS (
  SELECT spark_app_id, event_time_ms,
         coalesce(replace(replace(app_name, chr(10), ' '), chr(13), ''), 'unknown') AS name
  FROM kept WHERE kind = 'APP_START'
), latest AS (
  SELECT spark_app_id, max(event_time_ms) AS t FROM starts GROUP BY spark_app_id
), chosen AS (
  SELECT s.spark_app_id, s.event_time_ms AS t, min(s.name) AS name
  FROM starts s JOIN latest l ON s.spark_app_id = l.spark_app_id AND s.event_time_ms = l.t
  GROUP BY s.spark_app_id, s.event_time_ms
), context AS (
  SELECT spark_app_id, name, t FROM chosen WHERE t > 0
)
SELECT m.spark_app_id,
       CASE WHEN c.t IS NOT NULL AND coalesce(m.app_name, 'unknown') = 'unknown' THEN c.name ELSE m.app_name END AS app_name,
       CASE WHEN c.t IS NOT NULL THEN make_timestamp(c.t * 1000) ELSE m.start_time END AS start_time,
       end_time,
       CASE WHEN c.t IS NOT NULL AND end_time IS NOT NULL
            THEN CAST(floor((epoch_us(end_time) - c.t * 1000) / 1000.0) AS BIGINT) ELSE duration_ms END AS duration_ms,
       total_jobs, total_stages, total_executor_run_time, total_executor_cpu_time, total_input_bytes, total_output_bytes,
       total_shuffle_read_bytes, total_shuffle_write_bytes, total_memory_spilled, total_disk_spilled, success_flag, created_at
FROM spark_application_metrics m
LEFT JOIN context c ON m.spark_app_id = c.spark_app_id AND (m.start_time IS NULL OR epoch_us(m.start_time) = 0)
