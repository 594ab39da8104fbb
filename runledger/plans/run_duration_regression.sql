-- Runs taking at least twice the median of the same name's previous five runs.
WITH a AS (
  SELECT *, row_number() OVER (
           PARTITION BY spark_app_id
           ORDER BY created_at ASC NULLS LAST, duration_ms DESC NULLS LAST, app_name ASC NULLS LAST,
                    start_time ASC NULLS LAST, end_time ASC NULLS LAST, total_jobs ASC NULLS LAST,
                    total_stages ASC NULLS LAST, total_executor_run_time ASC NULLS LAST,
                    total_executor_cpu_time ASC NULLS LAST, total_input_bytes ASC NULLS LAST,
                    total_output_bytes ASC NULLS LAST, total_shuffle_read_bytes ASC NULLS LAST,
                    total_shuffle_write_bytes ASC NULLS LAST, total_memory_spilled ASC NULLS LAST,
                    total_disk_spilled ASC NULLS LAST, success_flag ASC NULLS LAST) AS rk
  FROM spark_application_metrics WHERE spark_app_id IS NOT NULL
), r AS (
  SELECT spark_app_id,
         CASE WHEN coalesce(lower(regexp_replace(app_name, '^\s+|\s+$', '', 'g')), '') = '' THEN 'unknown'
              ELSE lower(regexp_replace(app_name, '^\s+|\s+$', '', 'g')) END AS app_name,
         end_time, duration_ms
  FROM a
  WHERE rk = 1 AND end_time IS NOT NULL AND duration_ms IS NOT NULL
    AND CAST(start_time AS TIMESTAMP) > TIMESTAMP '1970-01-01 00:00:00'
), w AS (
  SELECT *,
         median(duration_ms) OVER prev AS baseline_ms,
         count(*) OVER prev AS n_prev
  FROM r
  WINDOW prev AS (PARTITION BY app_name ORDER BY end_time, spark_app_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT spark_app_id, app_name, end_time, duration_ms, CAST(baseline_ms AS DOUBLE) AS baseline_ms,
       CASE WHEN baseline_ms = 0 THEN NULL ELSE duration_ms / baseline_ms END AS ratio,
       CASE WHEN baseline_ms = 0 THEN NULL ELSE duration_ms / baseline_ms >= 2 END AS regressed
FROM w WHERE n_prev >= 3
