-- Stored jobs per status and power-of-two duration bucket.
WITH j AS (SELECT DISTINCT * FROM spark_job_metrics WHERE duration_ms IS NOT NULL),
b AS (
  SELECT status, CASE WHEN duration_ms <= 0 THEN -1 ELSE CAST(floor(log2(duration_ms)) AS INTEGER) END AS bucket FROM j
)
SELECT status, bucket, CASE WHEN bucket < 0 THEN CAST(0 AS BIGINT) ELSE CAST(1 AS BIGINT) << bucket END AS bucket_start_ms,
       count(*) AS jobs
FROM b GROUP BY 1, 2
