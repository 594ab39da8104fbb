-- The three longest stored jobs of each normalized application name.
WITH names AS (
  SELECT spark_app_id,
         min(CASE WHEN coalesce(lower(regexp_replace(app_name, '^\s+|\s+$', '', 'g')), '') = '' THEN 'unknown'
                  ELSE lower(regexp_replace(app_name, '^\s+|\s+$', '', 'g')) END) AS app_name
  FROM spark_application_metrics WHERE spark_app_id IS NOT NULL GROUP BY 1
), j AS (
  SELECT DISTINCT * FROM spark_job_metrics
  WHERE spark_app_id IS NOT NULL AND spark_job_id IS NOT NULL AND duration_ms IS NOT NULL
), r AS (
  SELECT coalesce(n.app_name, 'unknown') AS app_name, j.*,
         row_number() OVER (PARTITION BY coalesce(n.app_name, 'unknown')
                            ORDER BY j.duration_ms DESC, j.spark_app_id ASC NULLS LAST, j.spark_job_id ASC NULLS LAST,
                                     j.created_at ASC NULLS LAST) AS rk
  FROM j LEFT JOIN names n ON j.spark_app_id = n.spark_app_id
)
SELECT app_name, CAST(rk AS INTEGER) AS rank, spark_app_id, spark_job_id, duration_ms, status FROM r WHERE rk <= 3
