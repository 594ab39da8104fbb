-- Per UTC hour: distinct applications running at some instant of it.
WITH a AS (
  SELECT spark_app_id, CAST(start_time AS TIMESTAMP) AS s, CAST(end_time AS TIMESTAMP) AS e
  FROM spark_application_metrics
  WHERE spark_app_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
    AND CAST(start_time AS TIMESTAMP) > TIMESTAMP '1970-01-01 00:00:00' AND end_time > start_time
), h AS (
  SELECT spark_app_id,
         unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
  FROM a
)
SELECT hour_start, count(DISTINCT spark_app_id) AS applications FROM h GROUP BY 1
