-- Lifecycle events decoded from event-log lines.
WITH l AS (
  SELECT log_path, line_no, line,
         CASE WHEN contains(log_path, 'eventlog_v2_') THEN regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) END AS spark_app_id,
         json_extract_string(line, '$.Event') AS ev
  FROM (SELECT * FROM eventlog_lines WHERE coalesce(json_valid(line) AND starts_with(trim(line), '{'), false))
), k AS (
  SELECT *, CASE ev WHEN 'SparkListenerApplicationStart' THEN 'APP_START'
                    WHEN 'SparkListenerApplicationEnd' THEN 'APP_END'
                    WHEN 'SparkListenerJobStart' THEN 'JOB_START'
                    WHEN 'SparkListenerJobEnd' THEN 'JOB_END'
                    WHEN 'SparkListenerStageCompleted' THEN 'STAGE_COMPLETED' END AS kind,
         CAST(json_extract(line, '$."Stage Info".Accumulables') AS JSON[]) AS accs
  FROM l
), v AS (
  SELECT *,
    json_extract_string(line, '$.Timestamp') AS ts_s,
    json_extract_string(line, '$."Submission Time"') AS sub_s,
    json_extract_string(line, '$."Completion Time"') AS comp_s,
    json_extract_string(line, '$."Stage Info"."Completion Time"') AS scomp_s,
    json_extract_string(line, '$."Job ID"') AS job_s,
    json_extract_string(line, '$."Stage Info"."Stage ID"') AS sid_s,
    json_extract_string(line, '$."Stage Info"."Stage Attempt ID"') AS satt_s,
    json_extract_string(line, '$."Stage Info"."Number of Tasks"') AS ntask_s,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.executorRunTime')[1], '$.Value') AS m_rt,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.executorCpuTime')[1], '$.Value') AS m_cpu,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.input.bytesRead')[1], '$.Value') AS m_ib,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.input.recordsRead')[1], '$.Value') AS m_ir,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.output.bytesWritten')[1], '$.Value') AS m_ob,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.output.recordsWritten')[1], '$.Value') AS m_or,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.shuffle.read.localBytesRead')[1], '$.Value') AS m_srl,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.shuffle.read.remoteBytesRead')[1], '$.Value') AS m_srr,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.shuffle.read.recordsRead')[1], '$.Value') AS m_srrec,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.shuffle.write.bytesWritten')[1], '$.Value') AS m_swb,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.shuffle.write.recordsWritten')[1], '$.Value') AS m_swr,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.memoryBytesSpilled')[1], '$.Value') AS m_ms,
    json_extract_string(list_filter(accs, lambda a: json_extract_string(a, '$.Name') = 'internal.metrics.diskBytesSpilled')[1], '$.Value') AS m_ds
  FROM k WHERE kind IS NOT NULL
)
SELECT spark_app_id, kind,
  CASE WHEN kind IN ('APP_START', 'APP_END') THEN TRY_CAST(ts_s AS BIGINT)
       WHEN kind = 'JOB_START' THEN TRY_CAST(sub_s AS BIGINT)
       WHEN kind = 'JOB_END' THEN TRY_CAST(comp_s AS BIGINT)
       ELSE TRY_CAST(scomp_s AS BIGINT) END AS event_time_ms,
  CASE WHEN kind = 'APP_START' THEN json_extract_string(line, '$."App Name"') END AS app_name,
  CASE WHEN kind IN ('JOB_START', 'JOB_END') THEN TRY_CAST(job_s AS BIGINT) END AS job_id,
  CASE WHEN kind = 'JOB_END' THEN json_extract_string(line, '$."Job Result".Result') END AS job_result,
  CASE WHEN kind = 'JOB_START' THEN CAST(json_extract(line, '$."Stage IDs"') AS INTEGER[]) END AS stage_ids,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(sid_s AS INTEGER) END AS stage_id,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(satt_s AS INTEGER) END AS stage_attempt,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(ntask_s AS INTEGER) END AS num_tasks,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN json_extract_string(line, '$."Stage Info"."Stage Name"') END AS stage_name,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(m_rt AS BIGINT) END AS executor_run_time,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(m_cpu AS BIGINT) END AS executor_cpu_time,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(m_ib AS BIGINT) END AS input_bytes,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(m_ir AS BIGINT) END AS input_records,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(m_ob AS BIGINT) END AS output_bytes,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(m_or AS BIGINT) END AS output_records,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(m_srl AS BIGINT) + TRY_CAST(m_srr AS BIGINT) END AS shuffle_read_bytes,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(m_srrec AS BIGINT) END AS shuffle_read_records,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(m_swb AS BIGINT) END AS shuffle_write_bytes,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(m_swr AS BIGINT) END AS shuffle_write_records,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(m_ms AS BIGINT) END AS memory_spilled,
  CASE WHEN kind = 'STAGE_COMPLETED' THEN TRY_CAST(m_ds AS BIGINT) END AS disk_spilled
FROM v
