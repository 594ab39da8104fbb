"""Monitoring reports over the stored metric tables.

These answer the everyday questions: what ran recently, how many jobs failed,
which stages are slowest.  Recency filters compare the bare ``created_at``
column with a constant (``as_of - window`` is folded at planning time), so the
predicate reaches the Parquet scan and row groups outside the window are
skipped.  Top-n reports are ``orderBy(...).limit(n)``, which Spark plans as a
per-task top-n followed by a single merge of n rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import to_mib, to_seconds
from runledger.schemas import APPLICATION_TABLE, JOB_TABLE, STAGE_TABLE, column_names, APPLICATION_METRICS, JOB_METRICS

DEFAULT_WINDOW = dt.timedelta(hours=1)


def _as_of_column(as_of: dt.datetime | str | None) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of)


def created_within(
    table: DataFrame, window: dt.timedelta = DEFAULT_WINDOW, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Rows with ``created_at > as_of - window`` (strict, no upper bound, NULL excluded).

    ``as_of`` defaults to the current time; naive datetimes and strings are UTC.
    """
    return table.filter(F.col("created_at") > _as_of_column(as_of) - F.lit(window))


def application_summary(apps: DataFrame, window: dt.timedelta = DEFAULT_WINDOW, as_of=None) -> DataFrame:
    """Recent applications with duration in seconds and input/shuffle read in MiB."""
    return created_within(apps, window, as_of).select(
        "spark_app_id",
        "app_name",
        to_seconds("duration_ms").alias("duration_sec"),
        "total_jobs",
        "total_stages",
        to_mib("total_input_bytes").alias("input_mb"),
        to_mib("total_shuffle_read_bytes").alias("shuffle_read_mb"),
        "created_at",
    )


def job_status_distribution(jobs: DataFrame, window: dt.timedelta = DEFAULT_WINDOW, as_of=None) -> DataFrame:
    """Per completion status of recent jobs: how many, and their mean duration."""
    return (
        created_within(jobs, window, as_of)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("job_count"), F.avg("duration_ms").alias("avg_duration_ms"))
    )


def _stage_performance_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("execution_count"),
        F.avg("executor_run_time").alias("avg_run_time"),
        F.sum("shuffle_read_bytes").alias("total_shuffle_read"),
        F.sum("memory_spilled").alias("total_memory_spilled"),
    ]


def stage_performance(stages: DataFrame, window: dt.timedelta = DEFAULT_WINDOW, as_of=None) -> DataFrame:
    """Stage names of recent stage attempts, slowest average run time first."""
    return (
        created_within(stages, window, as_of)
        .groupBy("stage_name")
        .agg(*_stage_performance_aggs())
        .orderBy(F.col("avg_run_time").desc_nulls_last(), F.col("stage_name").asc_nulls_last())
    )


def stage_performance_daily(stages: DataFrame) -> DataFrame:
    """Per UTC day of ``created_at`` and stage name: executions, mean run time, shuffle read, spill."""
    return (
        stages.filter(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"), "stage_name")
        .agg(*_stage_performance_aggs())
    )


def _newest(table: DataFrame, n: int, keys: list[str]) -> DataFrame:
    order = [F.col("created_at").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]
    return table.orderBy(*order).limit(n)


def recent_applications(apps: DataFrame, n: int = 10) -> DataFrame:
    """The n newest stored application rows, all columns."""
    return _newest(apps, n, ["spark_app_id"]).select(*column_names(APPLICATION_METRICS))


def recent_jobs(jobs: DataFrame, n: int = 10) -> DataFrame:
    """The n newest stored job rows, all columns."""
    return _newest(jobs, n, ["spark_app_id", "spark_job_id"]).select(*column_names(JOB_METRICS))


RECENT_STAGE_COLUMNS = [
    "spark_app_id",
    "stage_id",
    "stage_name",
    "num_tasks",
    "executor_run_time",
    "shuffle_read_bytes",
    "shuffle_write_bytes",
    "created_at",
]


def recent_stages(stages: DataFrame, n: int = 20, columns: list[str] | None = None) -> DataFrame:
    """The n newest stored stage attempts, with the monitoring columns by default."""
    newest = _newest(stages, n, ["spark_app_id", "stage_id", "stage_attempt"])
    return newest.select(*(columns or RECENT_STAGE_COLUMNS))


def table_counts(apps: DataFrame, jobs: DataFrame, stages: DataFrame) -> DataFrame:
    """Row count of each stored table, repeats and NULL keys included."""

    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    return one(APPLICATION_TABLE, apps).unionByName(one(JOB_TABLE, jobs)).unionByName(one(STAGE_TABLE, stages))
