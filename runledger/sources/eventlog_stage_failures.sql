-- Failed stage attempts in event logs.
SELECT CASE WHEN contains(log_path, 'eventlog_v2_') THEN regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) END AS spark_app_id,
       TRY_CAST(json_extract_string(line, '$."Stage Info"."Stage ID"') AS INTEGER) AS stage_id,
       TRY_CAST(json_extract_string(line, '$."Stage Info"."Stage Attempt ID"') AS INTEGER) AS stage_attempt,
       json_extract_string(line, '$."Stage Info"."Stage Name"') AS stage_name,
       json_extract_string(line, '$."Stage Info"."Failure Reason"') AS failure_reason,
       TRY_CAST(json_extract_string(line, '$."Stage Info"."Completion Time"') AS BIGINT) AS completion_ms
FROM (SELECT log_path, line FROM eventlog_lines WHERE coalesce(json_valid(line) AND starts_with(trim(line), '{'), false))
WHERE json_extract_string(line, '$.Event') = 'SparkListenerStageCompleted'
  AND json_extract_string(line, '$."Stage Info"."Failure Reason"') IS NOT NULL
