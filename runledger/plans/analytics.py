"""Capacity, reliability and performance analytics over the stored metric tables.

The stored tables are insert-only and carry repeats, NULL keys and NULL
values; each report states how it treats them.  All groupings are hash
aggregations with partial aggregation, top-k reports use a per-group limit
that Spark applies before the shuffle (so a hot group ships at most k rows
per task), and joins to per-application lookup tables are left to adaptive
execution, which broadcasts them when their measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions import app_name_key, zero_if_null
from runledger.operators.merge import complete_keys, first_per_key
from runledger.operators.running import exact_medians, previous_values, running_sum
from runledger.plans.monitoring import DEFAULT_WINDOW, created_within
from runledger.schemas import APPLICATION_METRICS, column_names

APP = "spark_app_id"


def _epoch() -> Column:
    return F.timestamp_seconds(F.lit(0))


def _z(name: str) -> Column:
    return zero_if_null(F.col(name))


def _null_last(c: Column) -> Column:
    return F.struct(c.isNull(), c)


def app_names(apps: DataFrame) -> DataFrame:
    """One grouping name per application id: the smallest normalized stored name."""
    return (
        apps.filter(F.col(APP).isNotNull())
        .groupBy(APP)
        .agg(F.min(app_name_key("app_name")).alias("app_name"))
    )


def _with_app_name(rows: DataFrame, apps: DataFrame) -> DataFrame:
    return rows.join(app_names(apps), APP, "left").withColumn(
        "app_name", F.coalesce(F.col("app_name"), F.lit("unknown"))
    )


def daily_app_rollup(apps: DataFrame) -> DataFrame:
    """Per UTC day of the end and normalized application name: runs and resource totals."""
    runs = apps.dropDuplicates().filter(F.col("end_time").isNotNull())
    return runs.groupBy(F.to_date("end_time").alias("day"), app_name_key("app_name").alias("app_name")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(_z("duration_ms")).alias("total_duration_ms"),
        F.sum(_z("total_executor_cpu_time")).alias("total_cpu_ns"),
        F.sum(_z("total_input_bytes")).alias("total_input_bytes"),
        F.sum(_z("total_shuffle_read_bytes") + _z("total_shuffle_write_bytes")).alias("total_shuffle_bytes"),
        F.sum(_z("total_memory_spilled") + _z("total_disk_spilled")).alias("total_spilled_bytes"),
    )


def job_failure_rate_by_app_name(jobs: DataFrame, apps: DataFrame) -> DataFrame:
    """Per application name: stored jobs, failed jobs and the failure rate."""
    rows = _with_app_name(jobs.dropDuplicates().filter(F.col(APP).isNotNull()), apps)
    return (
        rows.groupBy("app_name")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(F.col("status").eqNullSafe(F.lit("FAILED"))).alias("failed_jobs"),
        )
        .withColumn("failure_rate", F.col("failed_jobs").cast("double") / F.col("jobs").cast("double"))
    )


def failed_job_details(
    jobs: DataFrame,
    apps: DataFrame,
    stages: DataFrame,
    window: dt.timedelta = DEFAULT_WINDOW,
    as_of=None,
) -> DataFrame:
    """Recent failed jobs with their application name and stored stage attempts."""
    failed = created_within(jobs, window, as_of).filter(F.col("status") == "FAILED").dropDuplicates()
    per_job = (
        stages.dropDuplicates()
        .filter(complete_keys(stages, [APP, "spark_job_id"]))
        .groupBy(APP, "spark_job_id")
        .agg(
            F.count(F.lit(1)).alias("stage_attempts"),
            F.count_if(F.col("stage_attempt") > 0).alias("retried_attempts"),
            F.sum(_z("executor_run_time")).alias("stage_run_time_ms"),
        )
    )
    rows = _with_app_name(failed, apps).join(per_job, [APP, "spark_job_id"], "left")
    return rows.select(
        APP,
        "spark_job_id",
        "app_name",
        "duration_ms",
        "created_at",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("stage_attempts", "retried_attempts", "stage_run_time_ms")],
    )


def job_stage_rollup(stages: DataFrame) -> DataFrame:
    """Stored stage attempts rolled up to their jobs."""
    rows = stages.dropDuplicates().filter(complete_keys(stages, [APP, "spark_job_id"]))
    return rows.groupBy(APP, "spark_job_id").agg(
        F.count_distinct("stage_id").alias("stages"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("stage_attempt") > 0).alias("retried_attempts"),
        F.sum(_z("num_tasks")).cast("bigint").alias("tasks"),
        F.sum(_z("executor_run_time")).alias("run_time_ms"),
        F.sum(_z("executor_cpu_time")).alias("cpu_ns"),
        F.sum(_z("shuffle_read_bytes")).alias("shuffle_read_bytes"),
        F.sum(_z("shuffle_write_bytes")).alias("shuffle_write_bytes"),
        F.sum(_z("memory_spilled") + _z("disk_spilled")).alias("spilled_bytes"),
    )


def stage_retry_summary(stages: DataFrame) -> DataFrame:
    """Per application: attempts, retried stages, and run time of attempts later retried."""
    rows = stages.dropDuplicates().filter(complete_keys(stages, [APP, "stage_id", "stage_attempt"]))
    last = rows.groupBy(APP, "stage_id").agg(F.max("stage_attempt").alias("_last_attempt"))
    marked = rows.join(last, [APP, "stage_id"], "inner")
    return marked.groupBy(APP).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct(F.when(F.col("stage_attempt") > 0, F.col("stage_id"))).alias("retried_stages"),
        F.coalesce(
            F.sum(F.when(F.col("stage_attempt") < F.col("_last_attempt"), _z("executor_run_time"))),
            F.lit(0).cast("bigint"),
        ).alias("wasted_run_time_ms"),
    )


def spill_hotspots(stages: DataFrame, n: int = 20) -> DataFrame:
    """The n stage names spilling the most memory plus disk bytes."""
    spill = _z("memory_spilled") + _z("disk_spilled")
    return (
        stages.dropDuplicates()
        .groupBy("stage_name")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(spill > 0).alias("spilling_attempts"),
            F.sum(spill).alias("spilled_bytes"),
        )
        .orderBy(F.col("spilled_bytes").desc(), F.col("stage_name").asc_nulls_last())
        .limit(n)
    )


def cpu_efficiency_by_app(stages: DataFrame) -> DataFrame:
    """Per application: run time (ms), CPU time (ns) and the share of run time spent on CPU."""
    rows = stages.dropDuplicates().filter(F.col(APP).isNotNull())
    agg = rows.groupBy(APP).agg(
        F.sum(_z("executor_run_time")).alias("run_time_ms"),
        F.sum(_z("executor_cpu_time")).alias("cpu_ns"),
    )
    return agg.withColumn(
        "cpu_share",
        F.when(
            F.col("run_time_ms") != 0,
            F.col("cpu_ns").cast("double") / (F.col("run_time_ms").cast("double") * F.lit(1e6)),
        ),
    )


def top_shuffle_apps(apps: DataFrame, n: int = 20) -> DataFrame:
    """The n applications with the most shuffle bytes (read plus write), ranked."""
    per_app = (
        apps.filter(F.col(APP).isNotNull())
        .groupBy(APP)
        .agg(F.max(_z("total_shuffle_read_bytes") + _z("total_shuffle_write_bytes")).alias("shuffle_bytes"))
    )
    top = per_app.orderBy(F.col("shuffle_bytes").desc(), F.col(APP).asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("shuffle_bytes").desc(), F.col(APP).asc()))
    )
    return ranked.select(F.col("rank").cast("int"), APP, "shuffle_bytes")


def slowest_jobs_per_app_name(jobs: DataFrame, apps: DataFrame, k: int = 3) -> DataFrame:
    """For each application name, its k longest stored jobs."""
    rows = jobs.dropDuplicates().filter(complete_keys(jobs, [APP, "spark_job_id", "duration_ms"]))
    named = _with_app_name(rows, apps)
    order = Window.partitionBy("app_name").orderBy(
        F.col("duration_ms").desc(),
        F.col(APP).asc_nulls_last(),
        F.col("spark_job_id").asc_nulls_last(),
        F.col("created_at").asc_nulls_last(),
    )
    return (
        named.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("app_name", F.col("rank").cast("int"), APP, "spark_job_id", "duration_ms", "status")
    )


def job_concurrency_peak(jobs: DataFrame) -> DataFrame:
    """Per application, the most jobs running at one instant and the first instant of it.

    Jobs run over [start, end).  Each start adds one and each end removes
    one; the running count after all changes at an instant holds until the
    next instant.  The running count is split by hour so a long-lived
    application does not go to a single task.
    """
    rows = (
        jobs.dropDuplicates()
        .filter(complete_keys(jobs, [APP, "spark_job_id", "start_time", "end_time"]))
        .filter(F.col("end_time") > F.col("start_time"))
    )
    changes = rows.select(
        APP,
        F.explode(
            F.array(
                F.struct(F.col("start_time").alias("t"), F.lit(1).alias("d")),
                F.struct(F.col("end_time").alias("t"), F.lit(-1).alias("d")),
            )
        ).alias("c"),
    ).select(APP, F.col("c.t").alias("t"), F.col("c.d").alias("d"))
    net = changes.groupBy(APP, "t").agg(F.sum("d").alias("d"))
    counted = running_sum(net, [APP], "t", "d", F.date_trunc("hour", "t"), out="running")
    return counted.groupBy(APP).agg(
        F.max(F.struct(F.col("running"), (-F.unix_micros("t")).alias("neg_t"))).alias("peak")
    ).select(
        APP,
        F.col("peak.running").cast("bigint").alias("peak_jobs"),
        F.timestamp_micros(-F.col("peak.neg_t")).alias("peak_at"),
    )


def running_apps_hourly(apps: DataFrame) -> DataFrame:
    """Per UTC hour, the number of distinct applications running at some instant of it."""
    rows = apps.filter(complete_keys(apps, [APP, "start_time", "end_time"])).filter(
        (F.col("start_time") > _epoch()) & (F.col("end_time") > F.col("start_time"))
    )
    hour = lambda time: F.floor(F.unix_micros(time) / 3_600_000_000)
    spans = rows.select(APP, hour(F.col("start_time")).alias("first"), hour(F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND")).alias("last"))
    # Stored repeats of an application can overlap; each hour counts it once.
    own = Window.partitionBy(APP).orderBy("first", "last")
    apart = F.col("first") > F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_span", F.sum("_new").over(own))
    spans = spans.groupBy(APP, "_span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    # Count starts and ends per hour, so a long run costs two rows and not one for each hour.
    change = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("n")), F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("n"))))
    changes = spans.select(change.alias("c")).groupBy("c.at").agg(F.sum("c.n").alias("n"))
    calendar = Window.orderBy("at")  # one row for each hour in which anything starts or ends
    running = changes.select("at", F.sum("n").over(calendar).alias("applications"), F.lead("at").over(calendar).alias("next"))
    hours = running.filter("applications > 0").select(F.explode(F.sequence("at", F.col("next") - 1)).alias("at"), "applications")
    return hours.select(F.timestamp_seconds(F.col("at") * 3600).alias("hour_start"), "applications")


def app_totals_consistency(apps: DataFrame, stages: DataFrame) -> DataFrame:
    """Stored application totals against the sums of the application's stored stage rows."""
    app_cols = column_names(APPLICATION_METRICS)
    chosen = first_per_key(
        apps.filter(F.col(APP).isNotNull()),
        [APP],
        [_null_last(F.col("created_at")), F.struct(F.col("total_stages").isNull(), -F.col("total_stages"))],
        app_cols,
    )
    per_app = (
        stages.dropDuplicates()
        .filter(F.col(APP).isNotNull())
        .groupBy(APP)
        .agg(
            F.count(F.lit(1)).alias("stage_rows"),
            F.sum(_z("executor_run_time")).alias("_rt"),
            F.sum(_z("shuffle_read_bytes")).alias("_sr"),
        )
    )
    joined = chosen.join(per_app, APP, "inner")
    total_stages = _z("total_stages")
    run_diff = _z("total_executor_run_time") - F.col("_rt")
    read_diff = _z("total_shuffle_read_bytes") - F.col("_sr")
    return joined.select(
        APP,
        total_stages.alias("total_stages"),
        "stage_rows",
        run_diff.alias("run_time_diff"),
        read_diff.alias("shuffle_read_diff"),
        ((F.col("stage_rows") == total_stages) & (run_diff == 0) & (read_diff == 0)).alias("consistent"),
    )


def job_duration_percentiles(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 job duration per status (rank error about 1/accuracy)."""
    rows = jobs.dropDuplicates().filter(F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("status").agg(F.count(F.lit(1)).alias("jobs"), q.alias("_q")).select(
        "status",
        "jobs",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


def stage_runtime_quantiles(stages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of executor run time per stage name."""
    rows = stages.dropDuplicates().filter(complete_keys(stages, ["stage_name", "executor_run_time"]))
    q = F.percentile_approx("executor_run_time", [0.5, 0.95], accuracy)
    return rows.groupBy("stage_name").agg(F.count(F.lit(1)).alias("attempts"), q.alias("_q")).select(
        "stage_name",
        "attempts",
        F.col("_q")[0].cast("bigint").alias("p50_run_time"),
        F.col("_q")[1].cast("bigint").alias("p95_run_time"),
    )


def daily_active_apps_approx(jobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of job end: jobs (exact) and distinct applications (HyperLogLog++)."""
    rows = jobs.filter(complete_keys(jobs, [APP, "end_time"]))
    return rows.groupBy(F.to_date("end_time").alias("day")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.approx_count_distinct(APP, rsd).alias("applications"),
    )


def _median_of_array(arr: Column) -> Column:
    s = F.sort_array(arr)
    n = F.size(s)
    lo = F.element_at(s, ((n + 1) / 2).cast("int"))
    hi = F.element_at(s, (n / 2 + 1).cast("int"))
    return F.when(n % 2 == 1, lo.cast("double")).otherwise((lo.cast("double") + hi.cast("double")) / 2.0)


def run_duration_regression(apps: DataFrame, history: int = 5, min_history: int = 3) -> DataFrame:
    """Runs taking at least twice the median of the same name's previous runs."""
    one_per_app = first_per_key(
        apps.filter(F.col(APP).isNotNull()),
        [APP],
        [_null_last(F.col("created_at")), F.struct(F.col("duration_ms").isNull(), -F.col("duration_ms"))],
        column_names(APPLICATION_METRICS),
    )
    runs = one_per_app.filter(
        F.col("end_time").isNotNull() & F.col("duration_ms").isNotNull() & (F.col("start_time") > _epoch())
    ).withColumn("app_name", app_name_key("app_name"))
    # The previous runs of the same name, found without putting a whole name in one task.
    with_prev = previous_values(runs, "app_name", ["end_time", APP], "duration_ms", history, F.date_trunc("hour", "end_time"), "_prev")
    scored = with_prev.filter(F.size("_prev") >= min_history).withColumn("baseline_ms", _median_of_array(F.col("_prev")))
    ratio = F.when(F.col("baseline_ms") != 0, F.col("duration_ms").cast("double") / F.col("baseline_ms"))
    return scored.select(
        APP,
        "app_name",
        "end_time",
        "duration_ms",
        "baseline_ms",
        ratio.alias("ratio"),
        (ratio >= 2.0).alias("regressed"),
    )


def stage_runtime_anomalies(stages: DataFrame, min_rows: int = 10, threshold: float = 5.0) -> DataFrame:
    """Stage attempts whose run time is far from their name's median, by median absolute deviation."""
    rows = stages.dropDuplicates().filter(complete_keys(stages, ["stage_name", "executor_run_time"]))
    med = exact_medians(rows, ["stage_name"], "executor_run_time").filter(F.col("n") >= min_rows)
    with_med = rows.join(med.drop("n").withColumnRenamed("median", "median_run_time"), "stage_name", "inner")
    # Medians end in .0 or .5, so doubled distances are whole numbers.
    distance = F.abs(F.col("executor_run_time") - F.col("median_run_time")) * 2
    mad = exact_medians(with_med.select("stage_name", distance.alias("distance")), ["stage_name"], "distance")
    mad = mad.select("stage_name", (F.col("median") / 2).alias("_mad"))
    scored = with_med.join(mad, "stage_name", "inner").filter(F.col("_mad") > 0)
    z = (F.col("executor_run_time") - F.col("median_run_time")) / (F.lit(1.4826) * F.col("_mad"))
    return (
        scored.withColumn("robust_z", z)
        .filter(F.abs(F.col("robust_z")) > threshold)
        .select(APP, "stage_id", "stage_attempt", "stage_name", "executor_run_time", "median_run_time", "robust_z")
    )


def runtime_input_fit(apps: DataFrame, min_runs: int = 3) -> DataFrame:
    """Per application name, least-squares line of run duration (ms) in input size (GiB)."""
    rows = (
        apps.dropDuplicates()
        .filter(complete_keys(apps, ["duration_ms", "total_input_bytes"]))
        .filter(F.col("start_time") > _epoch())
        .select(
            app_name_key("app_name").alias("app_name"),
            (F.col("total_input_bytes").cast("double") / F.lit(float(2**30))).alias("x"),
            F.col("duration_ms").cast("double").alias("y"),
        )
    )
    fit = rows.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("x").alias("_xmin"),
        F.max("x").alias("_xmax"),
        F.regr_intercept("y", "x").alias("intercept_ms"),
        F.regr_slope("y", "x").alias("ms_per_gib"),
        F.regr_r2("y", "x").alias("r2"),
    )
    return fit.filter((F.col("runs") >= min_runs) & (F.col("_xmin") != F.col("_xmax"))).select(
        "app_name", "runs", "intercept_ms", "ms_per_gib", F.coalesce(F.col("r2"), F.lit(1.0)).alias("r2")
    )


def job_duration_histogram(jobs: DataFrame) -> DataFrame:
    """Stored jobs per status and power-of-two duration bucket."""
    rows = jobs.dropDuplicates().filter(F.col("duration_ms").isNotNull())
    d = F.col("duration_ms")
    bucket = F.when(d <= 0, F.lit(-1)).otherwise(F.length(F.bin(d)) - 1).cast("int")
    return (
        rows.groupBy("status", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("jobs"))
        .select(
            "status",
            "bucket",
            F.when(F.col("bucket") < 0, F.lit(0).cast("bigint"))
            .otherwise(F.expr("shiftleft(CAST(1 AS BIGINT), bucket)"))
            .alias("bucket_start_ms"),
            "jobs",
        )
    )


def executor_time_by_day_and_name(stages: DataFrame, apps: DataFrame) -> DataFrame:
    """Executor run and CPU time per UTC day and application name, for chargeback.

    Each application has one name, the smallest of its records' names, so no stage row is charged twice;
    stages of unknown applications are charged to ``unknown``.
    """
    names = apps.filter(F.col(APP).isNotNull()).groupBy(APP).agg(F.min(app_name_key("app_name")).alias("app_name"))
    per_app = stages.dropDuplicates().groupBy(F.to_date("created_at").alias("day"), APP).agg(
        F.sum(F.coalesce("executor_run_time", F.lit(0))).alias("run_time_ms"),
        F.sum(F.coalesce("executor_cpu_time", F.lit(0))).alias("cpu_ns"),
    )
    named = per_app.join(names, APP, "left").withColumn("app_name", F.coalesce("app_name", F.lit("unknown")))
    return named.groupBy("day", "app_name").agg(
        F.sum("run_time_ms").alias("run_time_ms"), F.sum("cpu_ns").alias("cpu_ns")
    )
