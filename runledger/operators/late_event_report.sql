-- Events later than their application's first end, per application and kind.
WITH ends AS (
  SELECT spark_app_id, min(event_time_ms) AS app_end_ms
  FROM lifecycle_events WHERE kind = 'APP_END' GROUP BY spark_app_id
)
SELECT e.spark_app_id, e.kind, count(*) AS dropped_rows, max(e.event_time_ms) - min(n.app_end_ms) AS max_late_ms
FROM lifecycle_events e JOIN ends n USING (spark_app_id)
WHERE e.event_time_ms > n.app_end_ms
GROUP BY e.spark_app_id, e.kind
