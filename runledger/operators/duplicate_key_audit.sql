-- Keys stored more than once, with copies and distinct variants.
WITH a AS (SELECT spark_app_id, count(*) AS copies FROM spark_application_metrics WHERE spark_app_id IS NOT NULL GROUP BY 1),
av AS (SELECT spark_app_id, count(*) AS variants FROM (SELECT DISTINCT * FROM spark_application_metrics) WHERE spark_app_id IS NOT NULL GROUP BY 1),
j AS (SELECT spark_app_id, spark_job_id, count(*) AS copies FROM spark_job_metrics
      WHERE spark_app_id IS NOT NULL AND spark_job_id IS NOT NULL GROUP BY 1, 2),
jv AS (SELECT spark_app_id, spark_job_id, count(*) AS variants FROM (SELECT DISTINCT * FROM spark_job_metrics)
       WHERE spark_app_id IS NOT NULL AND spark_job_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT spark_app_id, stage_id, stage_attempt, count(*) AS copies FROM spark_stage_metrics
      WHERE spark_app_id IS NOT NULL AND stage_id IS NOT NULL AND stage_attempt IS NOT NULL GROUP BY 1, 2, 3),
sv AS (SELECT spark_app_id, stage_id, stage_attempt, count(*) AS variants FROM (SELECT DISTINCT * FROM spark_stage_metrics)
       WHERE spark_app_id IS NOT NULL AND stage_id IS NOT NULL AND stage_attempt IS NOT NULL GROUP BY 1, 2, 3)
SELECT 'spark_application_metrics' AS table_name, a.spark_app_id AS key_text, a.copies, av.variants
FROM a JOIN av USING (spark_app_id) WHERE a.copies >= 2
UNION ALL
SELECT 'spark_job_metrics', j.spark_app_id || '/' || CAST(j.spark_job_id AS VARCHAR), j.copies, jv.variants
FROM j JOIN jv USING (spark_app_id, spark_job_id) WHERE j.copies >= 2
UNION ALL
SELECT 'spark_stage_metrics', s.spark_app_id || '/' || CAST(s.stage_id AS VARCHAR) || '/' || CAST(s.stage_attempt AS VARCHAR),
       s.copies, sv.variants
FROM s JOIN sv USING (spark_app_id, stage_id, stage_attempt) WHERE s.copies >= 2
