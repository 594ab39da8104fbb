-- Row count of each stored table.
SELECT 'spark_application_metrics' AS table_name, count(*) AS row_count FROM spark_application_metrics
UNION ALL SELECT 'spark_job_metrics', count(*) FROM spark_job_metrics
UNION ALL SELECT 'spark_stage_metrics', count(*) FROM spark_stage_metrics
