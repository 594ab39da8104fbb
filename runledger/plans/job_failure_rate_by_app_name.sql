-- Per normalized application name: stored jobs, failed jobs, failure rate.
WITH names AS (
  SELECT spark_app_id,
         min(CASE WHEN coalesce(lower(regexp_replace(app_name, '^\s+|\s+$', '', 'g')), '') = '' THEN 'unknown'
                  ELSE lower(regexp_replace(app_name, '^\s+|\s+$', '', 'g')) END) AS app_name
  FROM spark_application_metrics WHERE spark_app_id IS NOT NULL GROUP BY 1
), j AS (SELECT DISTINCT * FROM spark_job_metrics WHERE spark_app_id IS NOT NULL)
SELECT coalesce(n.app_name, 'unknown') AS app_name, count(*) AS jobs,
       count(*) FILTER (WHERE j.status = 'FAILED') AS failed_jobs,
       CAST(count(*) FILTER (WHERE j.status = 'FAILED') AS DOUBLE) / count(*) AS failure_rate
FROM j LEFT JOIN names n USING (spark_app_id) GROUP BY 1
