-- The ten newest stored application rows.
SELECT * FROM spark_application_metrics
ORDER BY created_at DESC NULLS LAST, spark_app_id ASC NULLS LAST LIMIT 10
