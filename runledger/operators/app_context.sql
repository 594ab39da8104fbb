-- Name and start of every application with a kept event.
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
)
SELECT a.spark_app_id, coalesce(c.name, 'unknown') AS app_name, coalesce(c.t, 0) AS start_time_ms
FROM (SELECT DISTINCT spark_app_id FROM kept) a LEFT JOIN chosen c USING (spark_app_id)
