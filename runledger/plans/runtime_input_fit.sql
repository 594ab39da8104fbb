-- Per normalized name, least-squares line of duration (ms) in input (GiB).
WITH r AS (
  SELECT DISTINCT * FROM spark_application_metrics
  WHERE duration_ms IS NOT NULL AND total_input_bytes IS NOT NULL
    AND CAST(start_time AS TIMESTAMP) > TIMESTAMP '1970-01-01 00:00:00'
), x AS (
  SELECT CASE WHEN coalesce(lower(regexp_replace(app_name, '^\s+|\s+$', '', 'g')), '') = '' THEN 'unknown'
              ELSE lower(regexp_replace(app_name, '^\s+|\s+$', '', 'g')) END AS app_name,
         CAST(total_input_bytes AS DOUBLE) / 1073741824.0 AS x, CAST(duration_ms AS DOUBLE) AS y
  FROM r
)
SELECT app_name, count(*) AS runs, regr_intercept(y, x) AS intercept_ms, regr_slope(y, x) AS ms_per_gib,
       coalesce(regr_r2(y, x), 1.0) AS r2
FROM x GROUP BY 1 HAVING count(*) >= 3 AND min(x) <> max(x)
