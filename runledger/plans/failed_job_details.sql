-- Failed jobs recorded in the last hour with name and stored stage attempts.
WITH names AS (
  SELECT spark_app_id,
         min(CASE WHEN coalesce(lower(regexp_replace(app_name, '^\s+|\s+$', '', 'g')), '') = '' THEN 'unknown'
                  ELSE lower(regexp_replace(app_name, '^\s+|\s+$', '', 'g')) END) AS app_name
  FROM spark_application_metrics WHERE spark_app_id IS NOT NULL GROUP BY 1
), f AS (
  SELECT DISTINCT * FROM spark_job_metrics
  WHERE status = 'FAILED' AND created_at > CAST(current_timestamp AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 1 HOUR
), s AS (
  SELECT spark_app_id, spark_job_id, count(*) AS stage_attempts,
         count(*) FILTER (WHERE stage_attempt > 0) AS retried_attempts,
         CAST(sum(coalesce(executor_run_time, 0)) AS BIGINT) AS stage_run_time_ms
  FROM (SELECT DISTINCT * FROM spark_stage_metrics)
  WHERE spark_app_id IS NOT NULL AND spark_job_id IS NOT NULL GROUP BY 1, 2
)
SELECT f.spark_app_id, f.spark_job_id, coalesce(n.app_name, 'unknown') AS app_name, f.duration_ms, f.created_at,
       coalesce(s.stage_attempts, 0) AS stage_attempts, coalesce(s.retried_attempts, 0) AS retried_attempts,
       coalesce(s.stage_run_time_ms, 0) AS stage_run_time_ms
FROM f LEFT JOIN names n ON f.spark_app_id = n.spark_app_id
LEFT JOIN s ON f.spark_app_id = s.spark_app_id AND f.spark_job_id = s.spark_job_id
