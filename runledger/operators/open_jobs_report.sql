-- Jobs with a kept start and no kept end.
WITH ends AS (
  SELECT spark_app_id, min(event_time_ms) AS app_end_ms
  FROM lifecycle_events WHERE kind = 'APP_END' GROUP BY spark_app_id
), kept AS (
  SELECT e.*, ends.app_end_ms
  FROM lifecycle_events e LEFT JOIN ends USING (spark_app_id)
  WHERE ends.app_end_ms IS NULL OR e.event_time_ms <= ends.app_end_ms
), starts AS (
  SELECT spark_app_id, job_id, max(event_time_ms) AS start_ms, bool_or(app_end_ms IS NOT NULL) AS app_ended
  FROM kept WHERE kind = 'JOB_START' GROUP BY spark_app_id, job_id
), listed AS (
  SELECT s.spark_app_id, s.job_id, max(len(k.stage_ids)) AS n
  FROM starts s JOIN kept k
    ON k.kind = 'JOB_START' AND k.spark_app_id = s.spark_app_id
   AND k.job_id IS NOT DISTINCT FROM s.job_id AND k.event_time_ms = s.start_ms
  GROUP BY s.spark_app_id, s.job_id
)
SELECT s.spark_app_id, s.job_id, s.start_ms, CAST(l.n AS INTEGER) AS listed_stages, s.app_ended
FROM starts s JOIN listed l ON s.spark_app_id = l.spark_app_id AND s.job_id IS NOT DISTINCT FROM l.job_id
WHERE NOT EXISTS (
  SELECT 1 FROM kept k WHERE k.kind = 'JOB_END' AND k.spark_app_id = s.spark_app_id
     AND k.job_id IS NOT DISTINCT FROM s.job_id
)
