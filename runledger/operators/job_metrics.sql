-- Job records: earliest kept end paired with the latest kept start.
WITH ends AS (
  SELECT spark_app_id, min(event_time_ms) AS app_end_ms
  FROM lifecycle_events WHERE kind = 'APP_END' GROUP BY spark_app_id
), kept AS (
  SELECT e.*
  FROM lifecycle_events e LEFT JOIN ends USING (spark_app_id)
  WHERE ends.app_end_ms IS NULL OR e.event_time_ms <= ends.app_end_ms
), job_end AS (
  SELECT spark_app_id, job_id, min(event_time_ms) AS end_ms
  FROM kept WHERE kind = 'JOB_END' GROUP BY spark_app_id, job_id
), end_result AS (
  SELECT j.spark_app_id, j.job_id, j.end_ms,
         bool_or(k.job_result = 'JobSucceeded') AND NOT bool_or(k.job_result IS DISTINCT FROM 'JobSucceeded') AS ok
  FROM job_end j JOIN kept k
    ON k.kind = 'JOB_END' AND k.spark_app_id = j.spark_app_id
   AND k.job_id IS NOT DISTINCT FROM j.job_id AND k.event_time_ms = j.end_ms
  GROUP BY j.spark_app_id, j.job_id, j.end_ms
), job_start AS (
  SELECT spark_app_id, job_id, max(event_time_ms) AS start_ms
  FROM kept WHERE kind = 'JOB_START' GROUP BY spark_app_id, job_id
), start_stages AS (
  SELECT s.spark_app_id, s.job_id, s.start_ms, max(len(k.stage_ids)) AS n
  FROM job_start s JOIN kept k
    ON k.kind = 'JOB_START' AND k.spark_app_id = s.spark_app_id
   AND k.job_id IS NOT DISTINCT FROM s.job_id AND k.event_time_ms = s.start_ms
  GROUP BY s.spark_app_id, s.job_id, s.start_ms
)
SELECT e.spark_app_id,
       e.job_id AS spark_job_id,
       epoch_ms(coalesce(s.start_ms, e.end_ms)) AS start_time,
       epoch_ms(e.end_ms) AS end_time,
       e.end_ms - coalesce(s.start_ms, e.end_ms) AS duration_ms,
       CAST(s.n AS BIGINT) AS num_stages,
       CASE WHEN e.ok THEN 'SUCCEEDED' ELSE 'FAILED' END AS status,
       epoch_ms(e.end_ms) AS created_at
FROM end_result e LEFT JOIN start_stages s
  ON e.spark_app_id = s.spark_app_id AND e.job_id IS NOT DISTINCT FROM s.job_id
