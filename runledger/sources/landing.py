"""JSON-lines landing files: typed records for the three stored tables, and rejects.

Landing lines arrive as ``(file_name, line_no, line)`` rows (see
``read_landing_files`` for reading them from a folder).  A file feeds the
table named by its first path segment: ``applications/``, ``jobs/`` or
``stages/``.  Every field is first decoded as text with an explicit schema,
so a JSON number and a digit string look alike, and then typed by the rules
in ``runledger.functions``.  A line that is not one complete JSON object is a
reject, as is a record without an application id; empty lines are skipped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.functions import is_one_json_object, parse_bool_text, parse_epoch_or_iso, parse_int_text, strip_space
from runledger.schemas import (
    APPLICATION_TABLE,
    JOB_TABLE,
    LANDING_LINES,
    STAGE_TABLE,
    TABLE_SCHEMAS,
)

CORRUPT = "_corrupt_record"

# Landing folder prefix -> stored table it feeds.
PREFIX_TABLE = {
    "applications/": APPLICATION_TABLE,
    "jobs/": JOB_TABLE,
    "stages/": STAGE_TABLE,
}
TABLE_PREFIX = {t: p for p, t in PREFIX_TABLE.items()}

JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}


def text_schema(table: str) -> T.StructType:
    """The table's fields, all as text, plus the corrupt-record column."""
    fields = [T.StructField(f.name, T.StringType()) for f in TABLE_SCHEMAS[table].fields]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])


def _typed(field: T.StructField, raw: Column) -> Column:
    dtype = field.dataType
    if isinstance(dtype, T.TimestampType):
        return parse_epoch_or_iso(raw)
    if isinstance(dtype, T.LongType):
        return parse_int_text(raw, "bigint")
    if isinstance(dtype, T.IntegerType):
        return parse_int_text(raw, "int")
    if isinstance(dtype, T.BooleanType):
        return parse_bool_text(raw)
    return raw


def _parsed_lines(lines: DataFrame, table: str) -> DataFrame:
    prefix = TABLE_PREFIX[table]
    return lines.filter(F.col("file_name").startswith(prefix)).withColumn(
        "_j", F.from_json("line", text_schema(table), JSON_OPTIONS)
    )


def normalize_records(lines: DataFrame, table: str) -> DataFrame:
    """Typed records of one stored table from its landing lines, with ``file_name, line_no``."""
    parsed = _parsed_lines(lines, table).filter(is_one_json_object("line"))
    typed = [_typed(f, F.col("_j").getField(f.name)).alias(f.name) for f in TABLE_SCHEMAS[table].fields]
    return parsed.select("file_name", "line_no", *typed)


def normalize_applications(lines: DataFrame) -> DataFrame:
    return normalize_records(lines, APPLICATION_TABLE)


def normalize_jobs(lines: DataFrame) -> DataFrame:
    return normalize_records(lines, JOB_TABLE)


def normalize_stages(lines: DataFrame) -> DataFrame:
    return normalize_records(lines, STAGE_TABLE)


def landing_rejects(lines: DataFrame) -> DataFrame:
    """Non-empty landing lines that cannot be loaded, with the table and a reason."""
    table_of = F.lit(None).cast("string")
    for prefix, table in PREFIX_TABLE.items():
        table_of = F.when(F.col("file_name").startswith(prefix), F.lit(table)).otherwise(table_of)
    app_id = F.from_json(
        "line",
        T.StructType([T.StructField("spark_app_id", T.StringType()), T.StructField(CORRUPT, T.StringType())]),
        JSON_OPTIONS,
    )
    checked = lines.filter(strip_space(F.col("line")) != "").select(
        "file_name", "line_no", "line", table_of.alias("table_name"), app_id.alias("_j")
    )
    reason = (
        F.when(~is_one_json_object("line"), F.lit("malformed"))
        .when(F.col("_j.spark_app_id").isNull(), F.lit("null_key"))
    )
    return (
        checked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull() & F.col("table_name").isNotNull())
        .select("file_name", "line_no", "table_name", "reason", F.col("line").alias("raw"))
    )


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines from a folder of ``<kind>/<batch>.jsonl`` files.

    Each file is read whole in one task so lines keep their numbers; landing
    batches are small files by design.  ``file_name`` is relative to the
    folder.  A missing or empty folder gives no lines, not an error.
    """
    root = folder.rstrip("/") + "/"
    try:
        files = spark.read.text(f"{root}*/*.jsonl", wholetext=True)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LANDING_LINES)
    files = files.select(F.col("value"), F.col("_metadata.file_path").alias("path"))
    rel = F.regexp_extract("path", r"([^/]+/[^/]+)$", 1)
    body = F.regexp_replace("value", r"\n$", "")
    lines = files.select(rel.alias("file_name"), F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return lines.select(
        "file_name",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )
