-- Per UTC day of end and normalized application name: runs and resource totals.
WITH r AS (SELECT DISTINCT * FROM spark_application_metrics WHERE end_time IS NOT NULL)
SELECT CAST(end_time AS DATE) AS day,
       CASE WHEN coalesce(lower(regexp_replace(app_name, '^\s+|\s+$', '', 'g')), '') = '' THEN 'unknown'
            ELSE lower(regexp_replace(app_name, '^\s+|\s+$', '', 'g')) END AS app_name,
       count(*) AS runs,
       CAST(sum(coalesce(duration_ms, 0)) AS BIGINT) AS total_duration_ms,
       CAST(sum(coalesce(total_executor_cpu_time, 0)) AS BIGINT) AS total_cpu_ns,
       CAST(sum(coalesce(total_input_bytes, 0)) AS BIGINT) AS total_input_bytes,
       CAST(sum(coalesce(total_shuffle_read_bytes, 0) + coalesce(total_shuffle_write_bytes, 0)) AS BIGINT) AS total_shuffle_bytes,
       CAST(sum(coalesce(total_memory_spilled, 0) + coalesce(total_disk_spilled, 0)) AS BIGINT) AS total_spilled_bytes
FROM r GROUP BY 1, 2
