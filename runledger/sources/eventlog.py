"""Spark event logs: lifecycle events, an inventory of logs, and failed stage attempts.

Input is a DataFrame of event-log lines ``(log_path, line_no, line)``, one
JSON event per line, as ``read_log_files`` produces from the event-log folder
(``<dir>/eventlog_v2_<app id>/events_<n>_<app id>[.inprogress]``).  Every line
is decoded once with an explicit schema holding only the fields used here;
numbers are decoded as text and typed afterwards because Spark writes some
metric values as numbers and others as strings.  The application id comes
from the log path, since only the start event names it.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from runledger.functions import is_one_json_object, parse_int_text
from runledger.schemas import APP_END, APP_START, JOB_END, JOB_START, STAGE_COMPLETED, STAGE_METRIC_NAMES
from runledger.sources.landing import CORRUPT, JSON_OPTIONS

S = T.StringType()

ACCUMULABLE = T.StructType([T.StructField("Name", S), T.StructField("Value", S)])
STAGE_INFO = T.StructType(
    [
        T.StructField("Stage ID", S),
        T.StructField("Stage Attempt ID", S),
        T.StructField("Stage Name", S),
        T.StructField("Number of Tasks", S),
        T.StructField("Submission Time", S),
        T.StructField("Completion Time", S),
        T.StructField("Failure Reason", S),
        T.StructField("Accumulables", T.ArrayType(ACCUMULABLE)),
    ]
)
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("Event", S),
        T.StructField("App Name", S),
        T.StructField("App ID", S),
        T.StructField("Timestamp", S),
        T.StructField("Job ID", S),
        T.StructField("Submission Time", S),
        T.StructField("Completion Time", S),
        T.StructField("Stage IDs", T.ArrayType(S)),
        T.StructField("Job Result", T.StructType([T.StructField("Result", S)])),
        T.StructField("Stage Info", STAGE_INFO),
        T.StructField(CORRUPT, S),
    ]
)

# Fixed schema of Spark's binaryFile source.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", S),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
PACKED = ".zstd"

# Spark listener event name -> lifecycle kind.
EVENT_KINDS = {
    "SparkListenerApplicationStart": APP_START,
    "SparkListenerApplicationEnd": APP_END,
    "SparkListenerJobStart": JOB_START,
    "SparkListenerJobEnd": JOB_END,
    "SparkListenerStageCompleted": STAGE_COMPLETED,
}

# Stage metric column -> accumulable name suffix after "internal.metrics.".
# shuffle_read_bytes is the sum of the local and remote bytes read.
METRIC_ACCUMULABLES = {
    "executor_run_time": "executorRunTime",
    "executor_cpu_time": "executorCpuTime",
    "input_bytes": "input.bytesRead",
    "input_records": "input.recordsRead",
    "output_bytes": "output.bytesWritten",
    "output_records": "output.recordsWritten",
    "shuffle_read_records": "shuffle.read.recordsRead",
    "shuffle_write_bytes": "shuffle.write.bytesWritten",
    "shuffle_write_records": "shuffle.write.recordsWritten",
    "memory_spilled": "memoryBytesSpilled",
    "disk_spilled": "diskBytesSpilled",
}
SHUFFLE_READ_PARTS = ("shuffle.read.localBytesRead", "shuffle.read.remoteBytesRead")


def app_id_from_log_path(path: Column) -> Column:
    """The text between 'eventlog_v2_' and the next '/' of an event-log path."""
    found = F.regexp_extract(path, r"eventlog_v2_([^/]*)", 1)
    return F.when(path.contains("eventlog_v2_"), found)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Lines with their decoded event ``_e``, a validity flag ``_valid`` and ``spark_app_id``."""
    parsed = F.from_json("line", EVENT_SCHEMA, JSON_OPTIONS)
    return lines.select(
        "log_path",
        "line_no",
        "line",
        app_id_from_log_path(F.col("log_path")).alias("spark_app_id"),
        parsed.alias("_e"),
    ).withColumn("_valid", is_one_json_object("line"))


def bad_event_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not valid JSON objects, kept aside with their path and number."""
    return (
        parse_event_lines(lines)
        .filter(~F.col("_valid"))
        .select("log_path", "line_no", "spark_app_id", F.lit("malformed").alias("reason"), F.col("line").alias("raw"))
    )


def _accumulable(stage_info: Column, suffix: str) -> Column:
    name = "internal.metrics." + suffix
    first = F.try_element_at(F.filter(stage_info.getField("Accumulables"), lambda a: a.getField("Name") == name), F.lit(1))
    return parse_int_text(first.getField("Value"), "bigint")


def _int(c: Column) -> Column:
    return parse_int_text(c, "int")


def _long(c: Column) -> Column:
    return parse_int_text(c, "bigint")


def read_eventlog_events(lines: DataFrame) -> DataFrame:
    """Lifecycle-event rows from event-log lines, with the twelve stage metrics as columns."""
    kind = F.lit(None).cast("string")
    for event, k in EVENT_KINDS.items():
        kind = F.when(F.col("_e.Event") == event, F.lit(k)).otherwise(kind)
    # Most lines are of other events. A name that is not written out can only hide behind an escape.
    named = F.col("line").rlike("|".join([*EVENT_KINDS, r"\\u"]))
    # Filters would be moved below a plain column and decode the line again for each use; explode decodes it once.
    decoded = lines.where(named & is_one_json_object("line")).select(
        app_id_from_log_path(F.col("log_path")).alias("spark_app_id"),
        F.explode(F.array(F.from_json("line", EVENT_SCHEMA, JSON_OPTIONS))).alias("_e"),
    )
    rows = decoded.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    e = F.col("_e")
    info = e.getField("Stage Info")
    is_app = F.col("kind").isin(APP_START, APP_END)
    is_job = F.col("kind").isin(JOB_START, JOB_END)
    is_stage = F.col("kind") == STAGE_COMPLETED
    event_time = (
        F.when(is_app, _long(e.getField("Timestamp")))
        .when(F.col("kind") == JOB_START, _long(e.getField("Submission Time")))
        .when(F.col("kind") == JOB_END, _long(e.getField("Completion Time")))
        .when(is_stage, _long(info.getField("Completion Time")))
    )
    metrics = {m: _accumulable(info, suffix) for m, suffix in METRIC_ACCUMULABLES.items()}
    local, remote = (_accumulable(info, s) for s in SHUFFLE_READ_PARTS)
    metrics["shuffle_read_bytes"] = local + remote
    return rows.select(
        "spark_app_id",
        "kind",
        event_time.alias("event_time_ms"),
        F.when(F.col("kind") == APP_START, e.getField("App Name")).alias("app_name"),
        F.when(is_job, _long(e.getField("Job ID"))).alias("job_id"),
        F.when(F.col("kind") == JOB_END, e.getField("Job Result").getField("Result")).alias("job_result"),
        F.when(F.col("kind") == JOB_START, F.transform(e.getField("Stage IDs"), _int)).alias("stage_ids"),
        F.when(is_stage, _int(info.getField("Stage ID"))).alias("stage_id"),
        F.when(is_stage, _int(info.getField("Stage Attempt ID"))).alias("stage_attempt"),
        F.when(is_stage, _int(info.getField("Number of Tasks"))).alias("num_tasks"),
        F.when(is_stage, info.getField("Stage Name")).alias("stage_name"),
        *[F.when(is_stage, metrics[m]).alias(m) for m in STAGE_METRIC_NAMES],
    )


def as_lifecycle_events(events: DataFrame) -> DataFrame:
    """Event-log rows in the ``lifecycle_events`` layout (metrics folded into one struct)."""
    metrics = F.when(
        F.col("kind") == STAGE_COMPLETED, F.struct(*[F.col(m) for m in STAGE_METRIC_NAMES])
    )
    return events.select(
        "spark_app_id",
        "kind",
        "event_time_ms",
        "app_name",
        "job_id",
        "job_result",
        "stage_ids",
        "stage_id",
        "stage_attempt",
        "num_tasks",
        "stage_name",
        metrics.alias("metrics"),
    )


def eventlog_inventory(lines: DataFrame, first_event: bool = False) -> DataFrame:
    """One row per application log: files, lines, bad lines, in progress, has end, last event time.

    With ``first_event``, the time of the earliest event is added as ``first_event_ms``.
    """
    e = F.col("_e")
    info = e.getField("Stage Info")
    times = [
        _long(e.getField("Timestamp")),
        _long(e.getField("Submission Time")),
        _long(e.getField("Completion Time")),
        _long(info.getField("Submission Time")),
        _long(info.getField("Completion Time")),
    ]
    valid = F.col("_valid")
    return (
        parse_event_lines(lines)
        .groupBy("spark_app_id")
        .agg(
            F.count_distinct("log_path").alias("files"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~valid).alias("bad_lines"),
            F.max(F.col("log_path").endswith(".inprogress")).alias("in_progress"),
            F.coalesce(
                F.max(valid & (e.getField("Event") == "SparkListenerApplicationEnd")), F.lit(False)
            ).alias("has_end"),
            F.max(F.when(valid, F.greatest(*times))).alias("last_event_ms"),
            *([F.min(F.when(valid, F.least(*times))).alias("first_event_ms")] if first_event else []),
        )
    )


def eventlog_stage_failures(lines: DataFrame) -> DataFrame:
    """Failed stage attempts (a Failure Reason is present) with their reason and completion time."""
    info = F.col("_e").getField("Stage Info")
    rows = parse_event_lines(lines).filter(
        F.col("_valid")
        & (F.col("_e.Event") == "SparkListenerStageCompleted")
        & info.getField("Failure Reason").isNotNull()
    )
    return rows.select(
        "spark_app_id",
        _int(info.getField("Stage ID")).alias("stage_id"),
        _int(info.getField("Stage Attempt ID")).alias("stage_attempt"),
        info.getField("Stage Name").alias("stage_name"),
        info.getField("Failure Reason").alias("failure_reason"),
        _long(info.getField("Completion Time")).alias("completion_ms"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``(log_path, line_no, line)`` from ``(log_path, split_start, line)`` rows just as they were read.

    Each line is placed by the start of its file split and its position within
    the split, then numbered per file.
    """
    order = Window.partitionBy("log_path").orderBy("split_start", "_pos")
    placed = lines.withColumn("_pos", F.monotonically_increasing_id())
    return placed.select("log_path", F.row_number().over(order).cast("bigint").alias("line_no"), "line")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard  # only needed where logs are compressed

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            packed = zstandard.ZstdDecompressor().stream_reader(content.as_buffer(), read_across_frames=True)
            lines = io.TextIOWrapper(packed, encoding="utf-8", errors="replace")
            while some := [line.rstrip("\n") for line in islice(lines, 1000)]:
                yield pa.RecordBatch.from_pydict({"log_path": [path] * len(some), "line": some})


def placed_lines(reader: DataFrameReader | DataStreamReader, pattern: str) -> DataFrame:
    """``(log_path, split_start, line)`` of the log files under ``pattern``, in a batch or a stream.

    Plain files are split over tasks, however large they are. The text source would split ``.zstd`` files too,
    which cannot be read from the middle, so each of them is unpacked by one task, a thousand lines at a time.
    Rolled logs bound their size.
    """
    path = F.col("_metadata.file_path")
    plain = reader.text(pattern).where(~path.endswith(PACKED))
    plain = plain.select(path.alias("log_path"), F.col("_metadata.file_block_start").alias("split_start"), F.col("value").alias("line"))
    files = reader.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", f"*{PACKED}").load(pattern)
    unpacked = files.select("path", "content").mapInArrow(_unpack, "log_path string, line string")
    return plain.unionByName(unpacked.withColumn("split_start", F.lit(0).cast("bigint")))


def read_log_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of text log files, plain or ``.zstd``, as ``(log_path, line_no, line)`` in file order."""
    return number_lines(placed_lines(spark.read, pattern))
