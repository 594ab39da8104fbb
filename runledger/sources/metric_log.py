"""Write and read the tagged metric log.

Each record becomes one line ``[SPARK_METRICS][KIND] {json}``: application
starts (``APP_START``), finished applications (``APPLICATION``), finished jobs
(``JOB``, without ``num_stages``) and completed stage attempts (``STAGE``,
without ``spark_job_id``).  JSON is rendered by ``to_json``, which escapes
quotes, backslashes and control characters, so every line parses back to the
same values; timestamps are written as epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.operators.lifecycle import (
    app_start_records_from_kept,
    application_records_from_kept,
    gate_events,
    job_records_from_kept,
    stage_records_from_kept,
)
from runledger.schemas import APPLICATION_METRICS, JOB_METRICS, STAGE_METRICS
from runledger.sources.driver_log import tagged_lines
from runledger.sources.eventlog import read_log_files

JSON_WRITE = {"ignoreNullFields": "false"}


def _json_value(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_millis(F.col(field.name)).alias(field.name)
    return F.col(field.name)


def tagged(kind: str, records: DataFrame, fields: list[T.StructField], app_col: str) -> DataFrame:
    """One tagged line per record, fields in the given order."""
    payload = F.to_json(F.struct(*[_json_value(f) for f in fields]), JSON_WRITE)
    return records.select(
        F.col(app_col).alias("spark_app_id"),
        F.lit(kind).alias("kind"),
        F.concat(F.lit(f"[SPARK_METRICS][{kind}] "), payload).alias("line"),
    )


def metric_log_lines(events: DataFrame) -> DataFrame:
    """``(spark_app_id, kind, line)`` for every record the lifecycle events produce."""
    kept = gate_events(events)
    start_fields = [
        T.StructField("app_id", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("time", T.LongType()),
    ]
    job_fields = [f for f in JOB_METRICS.fields if f.name != "num_stages"]
    stage_fields = [f for f in STAGE_METRICS.fields if f.name != "spark_job_id"]
    return (
        tagged("APP_START", app_start_records_from_kept(kept), start_fields, "app_id")
        .unionByName(tagged("APPLICATION", application_records_from_kept(kept), APPLICATION_METRICS.fields, "spark_app_id"))
        .unionByName(tagged("JOB", job_records_from_kept(kept), job_fields, "spark_app_id"))
        .unionByName(tagged("STAGE", stage_records_from_kept(kept), stage_fields, "spark_app_id"))
    )


def write_metric_log(lines: DataFrame, path: str) -> None:
    """Write the lines as text files (one line per record) to a new folder."""
    lines.select("line").write.mode("errorifexists").text(path)


def read_metric_log(spark: SparkSession, path: str) -> DataFrame:
    """``(spark_app_id, kind, line)`` from a written metric log."""
    rows = tagged_lines(read_log_files(spark, f"{path.rstrip('/')}/*.txt"))
    app = F.when(
        F.col("kind") == "APP_START", F.get_json_object("payload", "$.app_id")
    ).otherwise(F.get_json_object("payload", "$.spark_app_id"))
    return rows.select(app.alias("spark_app_id"), "kind", "line")

