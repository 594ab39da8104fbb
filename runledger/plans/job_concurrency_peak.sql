-- Per application: most jobs running at one instant, and the first such instant.
WITH j AS (
  SELECT DISTINCT * FROM spark_job_metrics
  WHERE spark_app_id IS NOT NULL AND spark_job_id IS NOT NULL AND start_time IS NOT NULL
    AND end_time IS NOT NULL AND end_time > start_time
), c AS (
  SELECT spark_app_id, start_time AS t, 1 AS d FROM j
  UNION ALL SELECT spark_app_id, end_time AS t, -1 AS d FROM j
), n AS (SELECT spark_app_id, t, sum(d) AS d FROM c GROUP BY 1, 2),
r AS (
  SELECT spark_app_id, t, sum(d) OVER (PARTITION BY spark_app_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS running FROM n
), p AS (SELECT spark_app_id, max(running) AS peak FROM r GROUP BY 1)
SELECT r.spark_app_id, CAST(p.peak AS BIGINT) AS peak_jobs, min(r.t) AS peak_at
FROM r JOIN p ON r.spark_app_id = p.spark_app_id AND r.running = p.peak
GROUP BY r.spark_app_id, p.peak
