-- Lowest kept job start listing each (application, stage).
WITH ends AS (
  SELECT spark_app_id, min(event_time_ms) AS app_end_ms
  FROM lifecycle_events WHERE kind = 'APP_END' GROUP BY spark_app_id
), kept AS (
  SELECT e.*
  FROM lifecycle_events e LEFT JOIN ends USING (spark_app_id)
  WHERE ends.app_end_ms IS NULL OR e.event_time_ms <= ends.app_end_ms
), listed AS (
  SELECT spark_app_id, job_id, unnest(stage_ids) AS stage_id FROM kept WHERE kind = 'JOB_START'
)
SELECT spark_app_id, stage_id, min(job_id) AS spark_job_id
FROM listed WHERE stage_id IS NOT NULL GROUP BY spark_app_id, stage_id
