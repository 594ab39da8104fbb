"""Reports over Spark event logs: slow tasks, idle cores, costs of SQL queries, changed settings.

Input is a table of event-log lines ``(log_path, line_no, line)``. Each report decodes only the events it
names, with only the fields it needs; lines that are not one whole JSON object count nowhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions import app_name_key, is_one_json_object, parse_int_text
from runledger.operators.running import exact_medians, previous_values
from runledger.schemas import JOB_END, JOB_START, STAGE_COMPLETED
from runledger.sources.eventlog import app_id_from_log_path, eventlog_inventory, read_eventlog_events

APP = "spark_app_id"
ATTEMPT = [APP, "stage_id", "stage_attempt"]
HOUR_MS = 3_600_000

#: Settings that differ in every run.
RUN_SETTINGS = (
    "spark.app.id",
    "spark.app.name",
    "spark.app.startTime",
    "spark.app.submitTime",
    "spark.driver.host",
    "spark.driver.port",
)


def _long(c: str) -> Column:
    return parse_int_text(F.col(c), "bigint")


def _events(lines: DataFrame, fields: str, *names: str) -> DataFrame:
    """The named events, decoded into ``fields`` (DDL) as the struct ``e``. Other lines are skipped undecoded."""
    named = F.lit(False)
    for name in names:
        named = named | F.col("line").contains(name)
    event = F.from_json("line", f"Event string, {fields}")
    rows = lines.where(named).where(is_one_json_object("line"))
    return rows.select(app_id_from_log_path(F.col("log_path")).alias(APP), "log_path", "line_no", event.alias("e")).where(F.col("e.Event").isin(*names))


def _same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on keys that may be null; the keys of ``left`` stay."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return left.join(renamed, same, how).drop(*[f"_{k}" for k in keys])


def task_skew(lines: DataFrame) -> DataFrame:
    """Each stage attempt's longest task beside the median one.

    A task's time runs from its launch to its finish. A task reported twice counts with its longest time;
    failed and speculative tasks count too. ``skew`` is the longest time in medians, NULL if the median is 0.
    """
    fields = "`Stage ID` string, `Stage Attempt ID` string, `Task Info` struct<`Task ID`: string, `Launch Time`: string, `Finish Time`: string>"
    tasks = _events(lines, fields, "SparkListenerTaskEnd").select(
        APP,
        parse_int_text(F.col("e.Stage ID"), "int").alias("stage_id"),
        parse_int_text(F.col("e.Stage Attempt ID"), "int").alias("stage_attempt"),
        _long("e.Task Info.Task ID").alias("task_id"),
        (_long("e.Task Info.Finish Time") - _long("e.Task Info.Launch Time")).alias("ms"),
    )
    tasks = tasks.dropna(subset=["stage_id", "stage_attempt", "task_id", "ms"]).groupBy(*ATTEMPT, "task_id").agg(F.max("ms").alias("ms"))
    slowest = tasks.groupBy(*ATTEMPT).agg(F.max(F.struct("ms", (-F.col("task_id")).alias("minus_id"))).alias("slowest"))
    names = read_eventlog_events(lines.where(F.col("line").contains("SparkListenerStageCompleted")))
    names = names.where(F.col("kind") == STAGE_COMPLETED).groupBy(*ATTEMPT).agg(F.min("stage_name").alias("stage_name"))
    found = _same(_same(slowest, exact_medians(tasks, ATTEMPT, "ms"), ATTEMPT), names, ATTEMPT)
    return found.select(
        *ATTEMPT,
        "stage_name",
        F.col("n").alias("tasks"),
        F.col("median").alias("median_task_ms"),
        F.col("slowest.ms").alias("max_task_ms"),
        (-F.col("slowest.minus_id")).alias("slowest_task_id"),
        F.when(F.col("median") != 0, F.col("slowest.ms") / F.col("median")).alias("skew"),
    )


def sql_execution_costs(lines: DataFrame) -> DataFrame:
    """Jobs and stage attempts of event logs, rolled up to the SQL query that ran them.

    An application's jobs outside any query share a row whose ``execution_id`` is NULL. A job started several
    times belongs to the query of its latest start. A stage that several jobs list counts for the lowest job
    id only, so it counts once.
    """
    fields = "`Job ID` string, `Submission Time` string, Properties map<string, string>"
    prop = lambda name: F.try_element_at(F.col("e.Properties"), F.lit(name))
    start = F.struct(
        _long("e.Submission Time").alias("ms"), prop("spark.sql.execution.id").alias("execution_id"), prop("spark.job.description").alias("description")
    )
    jobs = _events(lines, fields, "SparkListenerJobStart").select(APP, _long("e.Job ID").alias("job_id"), start.alias("start"))
    jobs = jobs.groupBy(APP, "job_id").agg(F.max("start").alias("start"))
    events = read_eventlog_events(lines)
    ends = events.where(F.col("kind") == JOB_END).groupBy(APP, "job_id").agg(F.min(F.struct("event_time_ms", "job_result")).alias("end"))
    jobs = _same(jobs, ends, [APP, "job_id"]).select(APP, "job_id", "start.*", "end")
    query = [APP, "execution_id"]
    failed = F.col("end").isNotNull() & ~F.col("end.job_result").eqNullSafe(F.lit("JobSucceeded"))
    totals = jobs.groupBy(*query).agg(
        F.min(F.struct("job_id", "description")).alias("first"),
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(failed).alias("failed_jobs"),
        F.min("ms").alias("start_ms"),
        F.max("end.event_time_ms").alias("end_ms"),
    )
    listed = events.where(F.col("kind") == JOB_START).select(APP, "job_id", F.explode("stage_ids").alias("stage_id"))
    owners = _same(listed.groupBy(APP, "stage_id").agg(F.min("job_id").alias("job_id")), jobs.select(APP, "job_id", "execution_id"), [APP, "job_id"])
    stages = _same(events.where(F.col("kind") == STAGE_COMPLETED).distinct(), owners.drop("job_id"), [APP, "stage_id"], "inner")
    total = lambda *columns: F.sum(sum(F.coalesce(c, F.lit(0)) for c in columns))
    costs = stages.groupBy(*query).agg(
        F.count(F.lit(1)).alias("stage_attempts"),
        total("executor_run_time").alias("run_time_ms"),
        total("shuffle_read_bytes", "shuffle_write_bytes").alias("shuffle_bytes"),
        total("memory_spilled", "disk_spilled").alias("spilled_bytes"),
    )
    sums = ["stage_attempts", "run_time_ms", "shuffle_bytes", "spilled_bytes"]
    return _same(totals, costs, query).select(
        *query, F.col("first.description").alias("description"), "jobs", "failed_jobs", "start_ms", "end_ms", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in sums]
    )


def config_changes(lines: DataFrame, ignore: tuple[str, ...] = RUN_SETTINGS) -> DataFrame:
    """Spark properties whose value differs from the previous run of the same application name.

    Runs are ordered by start, then id. A property that is absent has the value NULL, as one that is set to
    NULL. Both runs' durations stand beside the change; they are NULL for runs without an end.
    """
    runs = _events(lines, "`App Name` string, Timestamp string", "SparkListenerApplicationStart", "SparkListenerApplicationEnd")
    time, is_start = _long("e.Timestamp"), F.col("e.Event") == "SparkListenerApplicationStart"
    runs = runs.where(F.col(APP).isNotNull()).groupBy(APP).agg(
        F.max(F.when(is_start, F.struct(time.alias("ms"), F.col("e.App Name").alias("name")))).alias("start"), F.min(F.when(~is_start, time)).alias("end_ms")
    )
    settings = _events(lines, "`Spark Properties` string", "SparkListenerEnvironmentUpdate").where(F.col(APP).isNotNull())
    text = F.col("e.Spark Properties")
    pairs = F.when(
        F.ltrim(text).startswith("["), F.transform(F.from_json(text, "array<array<string>>"), lambda p: F.struct(F.get(p, F.lit(0)).alias("key"), F.get(p, F.lit(1)).alias("value")))
    ).otherwise(F.map_entries(F.from_json(text, "map<string, string>")))
    file_no = F.regexp_extract("log_path", r"/events_([0-9]+)_[^/]*$", 1).try_cast("bigint")
    values = settings.select(APP, file_no.alias("file_no"), "line_no", F.posexplode(pairs).alias("pos", "pair")).where(~F.col("pair.key").isin(*ignore))
    last = F.max(F.struct("file_no", "line_no", "pos", F.col("pair.value").alias("value")))
    values = values.groupBy(APP, F.col("pair.key").alias("property")).agg(last.getField("value").alias("value"))

    runs = runs.where(F.col("start").isNotNull()).join(settings.select(APP).distinct(), APP).select(
        APP, app_name_key("start.name").alias("app_name"), F.col("start.ms").alias("start_ms"), (F.col("end_ms") - F.col("start.ms")).alias("duration_ms")
    )
    day = F.floor(F.coalesce("start_ms", F.lit(0)) / (24 * HOUR_MS))
    runs = previous_values(runs.withColumn("run", F.struct(APP, "duration_ms")), "app_name", ["start_ms", APP], "run", 1, day)
    runs = runs.where(F.size("previous") > 0).select(
        "app_name", APP, "duration_ms", F.get("previous", F.lit(0))[APP].alias("previous_app_id"), F.get("previous", F.lit(0))["duration_ms"].alias("previous_duration_ms")
    )
    new = runs.join(values, APP).select(APP, "property", F.col("value").alias("new_value"))
    old = runs.join(values.withColumnRenamed(APP, "previous_app_id"), "previous_app_id").select(APP, "property", F.col("value").alias("old_value"))
    changed = new.join(old, [APP, "property"], "full").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.join(runs, APP).select(
        "app_name", APP, "previous_app_id", "property", "old_value", "new_value", "duration_ms", "previous_duration_ms"
    )


def _covered_ms(intervals: DataFrame) -> DataFrame:
    """``(spark_app_id, covered_ms)``: the length of the union of ``(spark_app_id, from_ms, to_ms)``.

    Intervals are cut at full hours, so that a window holds an hour of an application, not all of it.
    """
    hours = F.sequence(F.floor(F.col("from_ms") / HOUR_MS), F.floor((F.col("to_ms") - 1) / HOUR_MS))
    parts = intervals.where("to_ms > from_ms").select("*", F.explode(hours).alias("hour"))
    parts = parts.select(
        APP, "hour", F.greatest("from_ms", F.col("hour") * HOUR_MS).alias("from_ms"), F.least("to_ms", (F.col("hour") + 1) * HOUR_MS).alias("to_ms")
    ).groupBy(APP, "hour", "from_ms").agg(F.max("to_ms").alias("to_ms"))
    before = Window.partitionBy(APP, "hour").orderBy("from_ms").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("to_ms") - F.greatest("from_ms", F.coalesce(F.max("to_ms").over(before), F.col("from_ms"))))
    return parts.select(APP, new.alias("ms")).groupBy(APP).agg(F.sum("ms").alias("covered_ms"))


def _spans(rows: DataFrame, key: str, spans: DataFrame) -> DataFrame:
    """From ``(spark_app_id, key, is_start, ms, cores)`` to each key's earliest start and the earliest end after it.

    Without such an end, a key runs to the end of its application's span.
    """
    keys = [APP, key]
    starts = rows.where("is_start").groupBy(*keys).agg(F.min(F.struct("ms", "cores")).alias("start"))
    ends = _same(rows.where("NOT is_start").select(*keys, "ms"), starts, keys, "inner").where("ms >= start.ms").groupBy(*keys).agg(F.min("ms").alias("to_ms"))
    found = _same(_same(starts, ends, keys), spans, [APP], "inner")
    return found.select(APP, F.col("start.ms").alias("from_ms"), F.coalesce("to_ms", "last_ms").alias("to_ms"), F.col("start.cores").alias("cores"))


def tuning_report(lines: DataFrame) -> DataFrame:
    """How long only the driver worked, and how much of the reserved executor cores each application used.

    The span of an application runs from its first to its last event time. ``driver_only_ms`` is the part of
    it in which no job runs. ``core_use`` may exceed 1 if executors were not reported.
    """
    times = eventlog_inventory(lines, first_event=True).where(F.col("last_event_ms").isNotNull())
    spans = times.select(APP, F.col("first_event_ms").alias("first_ms"), F.col("last_event_ms").alias("last_ms"))
    job = _events(lines, "`Job ID` string, `Submission Time` string, `Completion Time` string", "SparkListenerJobStart", "SparkListenerJobEnd")
    is_start = F.col("e.Event") == "SparkListenerJobStart"
    job = job.select(
        APP, _long("e.Job ID").alias("job_id"), is_start.alias("is_start"), F.when(is_start, _long("e.Submission Time")).otherwise(_long("e.Completion Time")).alias("ms"), F.lit(0).alias("cores")
    ).dropna(subset=["job_id", "ms"])
    covered = _covered_ms(_spans(job, "job_id", spans))
    executor = _events(
        lines, "Timestamp string, `Executor ID` string, `Executor Info` struct<`Total Cores`: string>", "SparkListenerExecutorAdded", "SparkListenerExecutorRemoved"
    )
    added = F.col("e.Event") == "SparkListenerExecutorAdded"
    executor = executor.select(
        APP, F.col("e.Executor ID").alias("executor_id"), added.alias("is_start"), _long("e.Timestamp").alias("ms"), _long("e.Executor Info.Total Cores").alias("cores")
    ).dropna(subset=["executor_id", "ms"]).where("cores IS NOT NULL OR NOT is_start")
    reserved = _spans(executor, "executor_id", spans).groupBy(APP).agg(F.sum(F.col("cores") * (F.col("to_ms") - F.col("from_ms"))).alias("reserved_core_ms"))
    stages = read_eventlog_events(lines.where(F.col("line").contains("SparkListenerStageCompleted"))).where(F.col("kind") == STAGE_COMPLETED).distinct()
    used = stages.groupBy(APP).agg(F.sum(F.coalesce("executor_run_time", F.lit(0))).alias("used_core_ms"))
    found = _same(_same(_same(spans, covered, [APP]), reserved, [APP]), used, [APP])
    zero = lambda c: F.coalesce(c, F.lit(0).cast("bigint"))
    wall = F.col("last_ms") - F.col("first_ms")
    return found.select(
        APP,
        wall.alias("wall_ms"),
        (wall - zero("covered_ms")).alias("driver_only_ms"),
        zero("reserved_core_ms").alias("reserved_core_ms"),
        zero("used_core_ms").alias("used_core_ms"),
        F.when(F.col("reserved_core_ms") != 0, zero("used_core_ms") / F.col("reserved_core_ms")).alias("core_use"),
    )
