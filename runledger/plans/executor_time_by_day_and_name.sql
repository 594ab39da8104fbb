WITH names AS (
    SELECT spark_app_id, min(coalesce(nullif(lower(regexp_replace(app_name, '^[\s\x1c-\x1f\x{85}\p{Z}]+|[\s\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')), ''), 'unknown')) AS app_name
    FROM spark_application_metrics WHERE spark_app_id IS NOT NULL GROUP BY spark_app_id
)
SELECT CAST(created_at AS DATE) AS day, coalesce(n.app_name, 'unknown') AS app_name,
    CAST(sum(coalesce(executor_run_time, 0)) AS BIGINT) AS run_time_ms, CAST(sum(coalesce(executor_cpu_time, 0)) AS BIGINT) AS cpu_ns
FROM (SELECT DISTINCT * FROM spark_stage_metrics) s LEFT JOIN names n USING (spark_app_id)
GROUP BY ALL
