-- The twenty stage names spilling the most bytes.
SELECT stage_name, count(*) AS attempts,
       count(*) FILTER (WHERE coalesce(memory_spilled, 0) + coalesce(disk_spilled, 0) > 0) AS spilling_attempts,
       CAST(sum(coalesce(memory_spilled, 0) + coalesce(disk_spilled, 0)) AS BIGINT) AS spilled_bytes
FROM (SELECT DISTINCT * FROM spark_stage_metrics)
GROUP BY 1
ORDER BY spilled_bytes DESC, stage_name ASC NULLS LAST
LIMIT 20
