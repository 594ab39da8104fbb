-- Kept distinct job starts and stage completions per application.
WITH ends AS (
  SELECT spark_app_id, min(event_time_ms) AS app_end_ms
  FROM lifecycle_events WHERE kind = 'APP_END' GROUP BY spark_app_id
), kept AS (
  SELECT DISTINCT e.*
  FROM lifecycle_events e LEFT JOIN ends USING (spark_app_id)
  WHERE ends.app_end_ms IS NULL OR e.event_time_ms <= ends.app_end_ms
)
SELECT spark_app_id,
       count(*) FILTER (WHERE kind = 'JOB_START') AS total_jobs,
       count(*) FILTER (WHERE kind = 'STAGE_COMPLETED') AS total_stages
FROM kept GROUP BY spark_app_id
