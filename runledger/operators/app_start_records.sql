-- Application-start records from gated, de-duplicated lifecycle events.
WITH ends AS (
  SELECT spark_app_id, min(event_time_ms) AS app_end_ms
  FROM lifecycle_events WHERE kind = 'APP_END' GROUP BY spark_app_id
), kept AS (
  SELECT DISTINCT e.*
  FROM lifecycle_events e LEFT JOIN ends USING (spark_app_id)
  WHERE ends.app_end_ms IS NULL OR e.event_time_ms <= ends.app_end_ms
)
SELECT spark_app_id AS app_id,
       coalesce(replace(replace(app_name, chr(10), ' '), chr(13), ''), 'unknown') AS app_name,
       event_time_ms AS time
FROM kept WHERE kind = 'APP_START'
