-- The twenty applications moving the most shuffle bytes.
WITH a AS (
  SELECT spark_app_id, max(coalesce(total_shuffle_read_bytes, 0) + coalesce(total_shuffle_write_bytes, 0)) AS shuffle_bytes
  FROM spark_application_metrics WHERE spark_app_id IS NOT NULL GROUP BY 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY shuffle_bytes DESC, spark_app_id ASC) AS INTEGER) AS rank,
         spark_app_id, CAST(shuffle_bytes AS BIGINT) AS shuffle_bytes
  FROM a
)
SELECT * FROM r WHERE rank <= 20
