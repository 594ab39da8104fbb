-- Stage attempts far from their name's median run time by robust z-score.
WITH s AS (SELECT DISTINCT * FROM spark_stage_metrics WHERE stage_name IS NOT NULL AND executor_run_time IS NOT NULL),
m AS (SELECT stage_name, median(executor_run_time) AS med FROM s GROUP BY 1 HAVING count(*) >= 10),
d AS (SELECT s.stage_name, median(abs(s.executor_run_time - m.med)) AS mad FROM s JOIN m USING (stage_name) GROUP BY 1)
SELECT s.spark_app_id, s.stage_id, s.stage_attempt, s.stage_name, s.executor_run_time,
       CAST(m.med AS DOUBLE) AS median_run_time,
       (s.executor_run_time - m.med) / (1.4826 * d.mad) AS robust_z
FROM s JOIN m USING (stage_name) JOIN d USING (stage_name)
WHERE d.mad > 0 AND abs((s.executor_run_time - m.med) / (1.4826 * d.mad)) > 5
