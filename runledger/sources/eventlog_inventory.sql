-- One row per application event log.
WITH l AS (
  SELECT log_path, line,
         CASE WHEN contains(log_path, 'eventlog_v2_') THEN regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) END AS spark_app_id,
         coalesce(json_valid(line) AND starts_with(trim(line), '{'), false) AS ok
  FROM eventlog_lines
), j AS (
  SELECT *, CASE WHEN ok THEN line END AS jline FROM l
), t AS (
  SELECT *,
    CASE WHEN ok THEN greatest(
      TRY_CAST(json_extract_string(jline, '$.Timestamp') AS BIGINT),
      TRY_CAST(json_extract_string(jline, '$."Submission Time"') AS BIGINT),
      TRY_CAST(json_extract_string(jline, '$."Completion Time"') AS BIGINT),
      TRY_CAST(json_extract_string(jline, '$."Stage Info"."Submission Time"') AS BIGINT),
      TRY_CAST(json_extract_string(jline, '$."Stage Info"."Completion Time"') AS BIGINT)) END AS last_ms,
    ok AND json_extract_string(jline, '$.Event') = 'SparkListenerApplicationEnd' AS is_end
  FROM j
)
SELECT spark_app_id, count(DISTINCT log_path) AS files, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS bad_lines,
       bool_or(ends_with(log_path, '.inprogress')) AS in_progress, coalesce(bool_or(is_end), false) AS has_end,
       max(last_ms) AS last_event_ms
FROM t GROUP BY spark_app_id
