-- Error lines of the metric writer per application and handler.
WITH e AS (
  SELECT log_path, line_no,
         substr(line, strpos(line, '[SPARK_METRICS][ERROR] ') + 23) AS payload
  FROM driver_log_lines WHERE contains(line, '[SPARK_METRICS][ERROR] ')
), p AS (
  SELECT CASE WHEN contains(log_path, '/driver-logs/') THEN regexp_extract(log_path, '/driver-logs/([^/]*)', 1) END AS spark_app_id,
         line_no,
         regexp_replace(CASE WHEN strpos(payload, ':') > 0 THEN substr(payload, 1, strpos(payload, ':') - 1) ELSE payload END, '^\s+|\s+$', '', 'g') AS handler,
         regexp_replace(CASE WHEN strpos(payload, ':') > 0 THEN substr(payload, strpos(payload, ':') + 1) ELSE '' END, '^\s+|\s+$', '', 'g') AS message
  FROM e
)
SELECT spark_app_id, handler, count(*) AS errors, min(line_no) AS first_line_no, count(DISTINCT message) AS messages
FROM p GROUP BY 1, 2
