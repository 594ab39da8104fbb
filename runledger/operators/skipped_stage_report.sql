-- Per job: stages listed at its start, completed, and never completed (kept events).
WITH ends AS (
  SELECT spark_app_id, min(event_time_ms) AS app_end_ms
  FROM lifecycle_events WHERE kind = 'APP_END' GROUP BY spark_app_id
), kept AS (
  SELECT e.*
  FROM lifecycle_events e LEFT JOIN ends USING (spark_app_id)
  WHERE ends.app_end_ms IS NULL OR e.event_time_ms <= ends.app_end_ms
), listed AS (
  SELECT DISTINCT spark_app_id, job_id, stage_id
  FROM (SELECT spark_app_id, job_id, unnest(stage_ids) AS stage_id FROM kept WHERE kind = 'JOB_START')
  WHERE stage_id IS NOT NULL
), completed AS (
  SELECT DISTINCT spark_app_id, stage_id FROM kept WHERE kind = 'STAGE_COMPLETED' AND stage_id IS NOT NULL
), per_job AS (
  SELECT l.spark_app_id, l.job_id, count(*) AS listed_stages, count(c.stage_id) AS completed_stages
  FROM listed l LEFT JOIN completed c ON l.spark_app_id = c.spark_app_id AND l.stage_id = c.stage_id
  GROUP BY l.spark_app_id, l.job_id
), ended AS (
  SELECT DISTINCT spark_app_id, job_id FROM kept WHERE kind = 'JOB_END'
)
SELECT p.spark_app_id, p.job_id, p.listed_stages, p.completed_stages,
       p.listed_stages - p.completed_stages AS skipped_stages,
       EXISTS (SELECT 1 FROM ended e WHERE e.spark_app_id = p.spark_app_id AND e.job_id IS NOT DISTINCT FROM p.job_id) AS job_ended
FROM per_job p
