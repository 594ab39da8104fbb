"""Explicit schemas for every input and stored table.

Nothing in the library infers a schema: JSON and Parquet inputs are read with
the types declared here so a load never pays for a second inference scan and a
missing field is NULL rather than an analysis error.
"""

from pyspark.sql import types as T

# The twelve stage metrics, in stored-table order.  Run time is milliseconds,
# CPU time nanoseconds, the rest bytes or records.
STAGE_METRIC_NAMES = [
    "executor_run_time",
    "executor_cpu_time",
    "input_bytes",
    "input_records",
    "output_bytes",
    "output_records",
    "shuffle_read_bytes",
    "shuffle_read_records",
    "shuffle_write_bytes",
    "shuffle_write_records",
    "memory_spilled",
    "disk_spilled",
]

# The eight application totals and the stage metric each one sums.
APP_TOTALS = [
    ("total_executor_run_time", "executor_run_time"),
    ("total_executor_cpu_time", "executor_cpu_time"),
    ("total_input_bytes", "input_bytes"),
    ("total_output_bytes", "output_bytes"),
    ("total_shuffle_read_bytes", "shuffle_read_bytes"),
    ("total_shuffle_write_bytes", "shuffle_write_bytes"),
    ("total_memory_spilled", "memory_spilled"),
    ("total_disk_spilled", "disk_spilled"),
]

# Lifecycle event kinds, in the order a single application emits them.
APP_START, JOB_START, STAGE_COMPLETED, JOB_END, APP_END = (
    "APP_START",
    "JOB_START",
    "STAGE_COMPLETED",
    "JOB_END",
    "APP_END",
)
LIFECYCLE_KINDS = [APP_START, JOB_START, STAGE_COMPLETED, JOB_END, APP_END]

STAGE_METRICS_STRUCT = T.StructType([T.StructField(n, T.LongType()) for n in STAGE_METRIC_NAMES])

LIFECYCLE_EVENTS = T.StructType(
    [
        T.StructField("spark_app_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("event_time_ms", T.LongType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("job_result", T.StringType()),
        T.StructField("stage_ids", T.ArrayType(T.IntegerType())),
        T.StructField("stage_id", T.IntegerType()),
        T.StructField("stage_attempt", T.IntegerType()),
        T.StructField("num_tasks", T.IntegerType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("metrics", STAGE_METRICS_STRUCT),
    ]
)

APPLICATION_METRICS = T.StructType(
    [
        T.StructField("spark_app_id", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("total_jobs", T.LongType()),
        T.StructField("total_stages", T.LongType()),
    ]
    + [T.StructField(n, T.LongType()) for n, _ in APP_TOTALS]
    + [
        T.StructField("success_flag", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

JOB_METRICS = T.StructType(
    [
        T.StructField("spark_app_id", T.StringType()),
        T.StructField("spark_job_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("num_stages", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

STAGE_METRICS = T.StructType(
    [
        T.StructField("spark_app_id", T.StringType()),
        T.StructField("spark_job_id", T.LongType()),
        T.StructField("stage_id", T.IntegerType()),
        T.StructField("stage_attempt", T.IntegerType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("num_tasks", T.IntegerType()),
    ]
    + [T.StructField(n, T.LongType()) for n in STAGE_METRIC_NAMES]
    + [T.StructField("created_at", T.TimestampType())]
)

# Stored table name -> (schema, key columns).
APPLICATION_TABLE = "spark_application_metrics"
JOB_TABLE = "spark_job_metrics"
STAGE_TABLE = "spark_stage_metrics"

TABLE_SCHEMAS = {
    APPLICATION_TABLE: APPLICATION_METRICS,
    JOB_TABLE: JOB_METRICS,
    STAGE_TABLE: STAGE_METRICS,
}
TABLE_KEYS = {
    APPLICATION_TABLE: ["spark_app_id"],
    JOB_TABLE: ["spark_app_id", "spark_job_id"],
    STAGE_TABLE: ["spark_app_id", "stage_id", "stage_attempt"],
}
METRIC_TABLES = [APPLICATION_TABLE, JOB_TABLE, STAGE_TABLE]

# Line tables: one row per line of a log or landing file.
LOG_LINES = T.StructType(
    [
        T.StructField("log_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
