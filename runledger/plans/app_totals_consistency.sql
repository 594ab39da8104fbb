-- Stored application totals against the sums of its distinct stored stage rows.
WITH a AS (
  SELECT *, row_number() OVER (
           PARTITION BY spark_app_id
           ORDER BY created_at ASC NULLS LAST, total_stages DESC NULLS LAST, app_name ASC NULLS LAST,
                    start_time ASC NULLS LAST, end_time ASC NULLS LAST, duration_ms ASC NULLS LAST,
                    total_jobs ASC NULLS LAST, total_executor_run_time ASC NULLS LAST,
                    total_executor_cpu_time ASC NULLS LAST, total_input_bytes ASC NULLS LAST,
                    total_output_bytes ASC NULLS LAST, total_shuffle_read_bytes ASC NULLS LAST,
                    total_shuffle_write_bytes ASC NULLS LAST, total_memory_spilled ASC NULLS LAST,
                    total_disk_spilled ASC NULLS LAST, success_flag ASC NULLS LAST) AS rk
  FROM spark_application_metrics WHERE spark_app_id IS NOT NULL
), s AS (
  SELECT spark_app_id, count(*) AS stage_rows, sum(coalesce(executor_run_time, 0)) AS rt,
         sum(coalesce(shuffle_read_bytes, 0)) AS sr
  FROM (SELECT DISTINCT * FROM spark_stage_metrics) WHERE spark_app_id IS NOT NULL GROUP BY 1
)
SELECT a.spark_app_id, coalesce(a.total_stages, 0) AS total_stages, s.stage_rows,
       CAST(coalesce(a.total_executor_run_time, 0) - s.rt AS BIGINT) AS run_time_diff,
       CAST(coalesce(a.total_shuffle_read_bytes, 0) - s.sr AS BIGINT) AS shuffle_read_diff,
       (s.stage_rows = coalesce(a.total_stages, 0) AND coalesce(a.total_executor_run_time, 0) = s.rt
        AND coalesce(a.total_shuffle_read_bytes, 0) = s.sr) AS consistent
FROM a JOIN s ON a.spark_app_id = s.spark_app_id
WHERE a.rk = 1
