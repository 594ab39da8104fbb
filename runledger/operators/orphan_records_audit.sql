-- Job and stage rows without an application row; stage rows whose job is not stored.
WITH apps AS (SELECT DISTINCT spark_app_id FROM spark_application_metrics WHERE spark_app_id IS NOT NULL),
jk AS (SELECT DISTINCT spark_app_id, spark_job_id FROM spark_job_metrics
       WHERE spark_app_id IS NOT NULL AND spark_job_id IS NOT NULL),
jc AS (SELECT spark_app_id, count(*) AS n FROM spark_job_metrics WHERE spark_app_id IS NOT NULL GROUP BY 1),
sc AS (
  SELECT s.spark_app_id, count(*) AS n,
         count(*) FILTER (WHERE s.spark_job_id IS NOT NULL AND jk.spark_job_id IS NULL) AS nojob
  FROM spark_stage_metrics s LEFT JOIN jk ON s.spark_app_id = jk.spark_app_id AND s.spark_job_id = jk.spark_job_id
  WHERE s.spark_app_id IS NOT NULL GROUP BY 1
), ids AS (SELECT spark_app_id FROM jc UNION SELECT spark_app_id FROM sc),
o AS (
  SELECT ids.spark_app_id,
         CASE WHEN apps.spark_app_id IS NULL THEN coalesce(jc.n, 0) ELSE 0 END AS jobs_without_app,
         CASE WHEN apps.spark_app_id IS NULL THEN coalesce(sc.n, 0) ELSE 0 END AS stages_without_app,
         coalesce(sc.nojob, 0) AS stages_without_job
  FROM ids LEFT JOIN apps ON ids.spark_app_id = apps.spark_app_id
  LEFT JOIN jc ON ids.spark_app_id = jc.spark_app_id
  LEFT JOIN sc ON ids.spark_app_id = sc.spark_app_id
)
SELECT * FROM o WHERE jobs_without_app > 0 OR stages_without_app > 0 OR stages_without_job > 0
