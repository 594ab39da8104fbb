"""Streaming sources of lifecycle events and of log or landing lines.

The file source keeps the set of files already read in the query's
checkpoint, so every file is read exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.sources.eventlog import BINARY_FILE, placed_lines


def _file_options(reader, max_files_per_trigger: int | None, archive_dir: str | None):
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        # Move each file aside once its micro-batch is committed, like renaming loaded files.
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or glob), read with an explicit schema.

    With ``archive_dir`` each consumed file is moved there after its micro-batch commits.
    """
    reader = _file_options(spark.readStream.schema(schema), max_files_per_trigger, archive_dir)
    return reader.parquet(path)


def stream_text_files(
    spark: SparkSession,
    pattern: str,
    path_column: str = "log_path",
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Whole text files arriving under ``pattern`` as ``(<path_column>, line_no, line)`` rows.

    Files are read whole (one row per file) so lines keep their numbers; a
    trailing carriage return is dropped and the empty piece after a final
    line feed is not a line.
    """
    reader = _file_options(spark.readStream.format("binaryFile").schema(BINARY_FILE), max_files_per_trigger, archive_dir)
    files = reader.load(pattern).select(F.col("path"), F.decode(F.col("content"), "UTF-8").alias("text"))
    body = F.regexp_replace("text", r"\n$", "")
    lines = files.select("path", F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return lines.select(
        F.col("path").alias(path_column),
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )


def stream_log_files(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of log files arriving under ``pattern``, plain or ``.zstd``, as ``(log_path, split_start, line)``.

    ``eventlog.number_lines`` numbers the lines of a micro-batch.
    """
    return placed_lines(_file_options(spark.readStream, max_files_per_trigger, None), pattern)
