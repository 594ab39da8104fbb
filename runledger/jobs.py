"""Runnable read-only jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``<base_dir>/<table>.parquet``) and returns the result DataFrame without
running it.  Jobs that write (loads, merges, maintenance, streams) take a
``MetricStore`` instead and live in ``runledger.plans.loads`` and
``runledger.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger.operators import audits, lifecycle
from runledger.plans import analytics, eventlog_reports, monitoring, workloads
from runledger.sources import driver_log, eventlog, landing
from runledger.schemas import APPLICATION_TABLE, JOB_TABLE, STAGE_TABLE
from runledger.session import configure
from runledger.sources.tables import read_parquet_table


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_parquet_table(spark, base_dir, name)


def _events(spark, base_dir):
    return _table(spark, base_dir, "lifecycle_events")


# Lifecycle records -------------------------------------------------------


def drop_after_app_end(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.drop_after_app_end(_events(spark, base_dir))


def app_start_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.app_start_records(_events(spark, base_dir))


def stage_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.stage_metrics(_events(spark, base_dir))


def job_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.job_metrics(_events(spark, base_dir))


def app_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.app_context(_events(spark, base_dir))


def stage_job_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.stage_job_links(_events(spark, base_dir))


def app_activity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.app_activity_counts(_events(spark, base_dir))


def app_resource_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.app_resource_totals(_events(spark, base_dir))


def application_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.application_metrics(_events(spark, base_dir))


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.late_event_report(_events(spark, base_dir))


def open_jobs_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.open_jobs_report(_events(spark, base_dir))


def skipped_stage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.skipped_stage_report(_events(spark, base_dir))


# Monitoring reports ------------------------------------------------------


def application_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.application_summary(_table(spark, base_dir, APPLICATION_TABLE))


def job_status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.job_status_distribution(_table(spark, base_dir, JOB_TABLE))


def stage_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.stage_performance(_table(spark, base_dir, STAGE_TABLE))


def stage_performance_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.stage_performance_daily(_table(spark, base_dir, STAGE_TABLE))


def recent_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.recent_applications(_table(spark, base_dir, APPLICATION_TABLE))


def recent_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.recent_jobs(_table(spark, base_dir, JOB_TABLE))


def recent_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.recent_stages(_table(spark, base_dir, STAGE_TABLE))


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.table_counts(
        _table(spark, base_dir, APPLICATION_TABLE),
        _table(spark, base_dir, JOB_TABLE),
        _table(spark, base_dir, STAGE_TABLE),
    )


# Analytics over the stored tables -----------------------------------------


def _apps(spark, base_dir):
    return _table(spark, base_dir, APPLICATION_TABLE)


def _jobs(spark, base_dir):
    return _table(spark, base_dir, JOB_TABLE)


def _stages(spark, base_dir):
    return _table(spark, base_dir, STAGE_TABLE)


def daily_app_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_app_rollup(_apps(spark, base_dir))


def job_failure_rate_by_app_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.job_failure_rate_by_app_name(_jobs(spark, base_dir), _apps(spark, base_dir))


def failed_job_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.failed_job_details(_jobs(spark, base_dir), _apps(spark, base_dir), _stages(spark, base_dir))


def job_stage_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.job_stage_rollup(_stages(spark, base_dir))


def stage_retry_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.stage_retry_summary(_stages(spark, base_dir))


def spill_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.spill_hotspots(_stages(spark, base_dir))


def cpu_efficiency_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.cpu_efficiency_by_app(_stages(spark, base_dir))


def top_shuffle_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_shuffle_apps(_apps(spark, base_dir))


def slowest_jobs_per_app_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.slowest_jobs_per_app_name(_jobs(spark, base_dir), _apps(spark, base_dir))


def job_concurrency_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.job_concurrency_peak(_jobs(spark, base_dir))


def running_apps_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.running_apps_hourly(_apps(spark, base_dir))


def app_totals_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.app_totals_consistency(_apps(spark, base_dir), _stages(spark, base_dir))


def job_duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.job_duration_percentiles(_jobs(spark, base_dir))


def stage_runtime_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.stage_runtime_quantiles(_stages(spark, base_dir))


def daily_active_apps_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_active_apps_approx(_jobs(spark, base_dir))


def run_duration_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.run_duration_regression(_apps(spark, base_dir))


def stage_runtime_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.stage_runtime_anomalies(_stages(spark, base_dir))


def runtime_input_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.runtime_input_fit(_apps(spark, base_dir))


def workload_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return workloads.workload_clusters(_apps(spark, base_dir))


def job_duration_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.job_duration_histogram(_jobs(spark, base_dir))


# Audits --------------------------------------------------------------------


def duplicate_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.duplicate_key_audit(_apps(spark, base_dir), _jobs(spark, base_dir), _stages(spark, base_dir))


def orphan_records_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.orphan_records_audit(_apps(spark, base_dir), _jobs(spark, base_dir), _stages(spark, base_dir))


def merge_conflicts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    records = landing.normalize_applications(_table(spark, base_dir, "landing_lines"))
    return audits.merge_conflicts_report(records, _apps(spark, base_dir))


# Landing files -------------------------------------------------------------


def normalize_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.normalize_applications(_table(spark, base_dir, "landing_lines"))


def normalize_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.normalize_jobs(_table(spark, base_dir, "landing_lines"))


def normalize_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.normalize_stages(_table(spark, base_dir, "landing_lines"))


def landing_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.landing_rejects(_table(spark, base_dir, "landing_lines"))


# Event logs and driver logs --------------------------------------------------


def _eventlog_lines(spark, base_dir):
    return _table(spark, base_dir, "eventlog_lines")


def _driver_lines(spark, base_dir):
    return _table(spark, base_dir, "driver_log_lines")


def read_eventlog_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return eventlog.read_eventlog_events(_eventlog_lines(spark, base_dir))


def eventlog_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return eventlog.eventlog_inventory(_eventlog_lines(spark, base_dir))


def eventlog_stage_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return eventlog.eventlog_stage_failures(_eventlog_lines(spark, base_dir))


def parse_metric_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_log.parse_metric_log(_driver_lines(spark, base_dir))


def metric_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_log.metric_log_rejects(_driver_lines(spark, base_dir))


def driver_log_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_log.driver_log_error_summary(_driver_lines(spark, base_dir))


def executor_time_by_day_and_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.executor_time_by_day_and_name(_stages(spark, base_dir), _apps(spark, base_dir))


def driver_log_problem_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_log.driver_log_problem_patterns(_table(spark, base_dir, "driver_log_lines"))


# Event-log reports ---------------------------------------------------------


def eventlog_task_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    return eventlog_reports.task_skew(_table(spark, base_dir, "eventlog_lines"))


def eventlog_tuning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return eventlog_reports.tuning_report(_table(spark, base_dir, "eventlog_lines"))


def config_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return eventlog_reports.config_changes(_table(spark, base_dir, "eventlog_lines"))


def sql_execution_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    return eventlog_reports.sql_execution_costs(_table(spark, base_dir, "eventlog_lines"))
