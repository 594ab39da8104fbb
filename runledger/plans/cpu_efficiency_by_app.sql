-- Per application: run time, CPU time and CPU share of run time.
WITH a AS (
  SELECT spark_app_id, sum(coalesce(executor_run_time, 0)) AS rt, sum(coalesce(executor_cpu_time, 0)) AS cpu
  FROM (SELECT DISTINCT * FROM spark_stage_metrics) WHERE spark_app_id IS NOT NULL GROUP BY 1
)
SELECT spark_app_id, CAST(rt AS BIGINT) AS run_time_ms, CAST(cpu AS BIGINT) AS cpu_ns,
       CASE WHEN rt = 0 THEN NULL ELSE CAST(cpu AS DOUBLE) / (CAST(rt AS DOUBLE) * 1000000.0) END AS cpu_share
FROM a
