-- Lifecycle events kept by the end-of-application gate (repeats preserved).
WITH ends AS (
  SELECT spark_app_id, min(event_time_ms) AS app_end_ms
  FROM lifecycle_events WHERE kind = 'APP_END' GROUP BY spark_app_id
)
SELECT e.spark_app_id, e.kind, e.event_time_ms, e.app_name, e.job_id, e.job_result, e.stage_ids,
       e.stage_id, e.stage_attempt, e.num_tasks, e.stage_name, e.metrics
FROM lifecycle_events e LEFT JOIN ends USING (spark_app_id)
WHERE ends.app_end_ms IS NULL OR e.event_time_ms <= ends.app_end_ms
