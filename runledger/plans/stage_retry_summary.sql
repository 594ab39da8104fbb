-- Per application: attempts, retried stages, run time of attempts later retried.
WITH s AS (
  SELECT DISTINCT * FROM spark_stage_metrics
  WHERE spark_app_id IS NOT NULL AND stage_id IS NOT NULL AND stage_attempt IS NOT NULL
), m AS (SELECT spark_app_id, stage_id, max(stage_attempt) AS last_attempt FROM s GROUP BY 1, 2)
SELECT s.spark_app_id, count(*) AS attempts,
       count(DISTINCT s.stage_id) FILTER (WHERE s.stage_attempt > 0) AS retried_stages,
       CAST(coalesce(sum(coalesce(s.executor_run_time, 0)) FILTER (WHERE s.stage_attempt < m.last_attempt), 0) AS BIGINT) AS wasted_run_time_ms
FROM s JOIN m ON s.spark_app_id = m.spark_app_id AND s.stage_id = m.stage_id
GROUP BY 1
