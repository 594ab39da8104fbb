-- The ten newest stored job rows.
SELECT * FROM spark_job_metrics
ORDER BY created_at DESC NULLS LAST, spark_app_id ASC NULLS LAST, spark_job_id ASC NULLS LAST LIMIT 10
