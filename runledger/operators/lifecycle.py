"""Fold lifecycle events into application, job and stage records.

Input is a ``lifecycle_events`` DataFrame (``runledger.schemas.LIFECYCLE_EVENTS``)
holding the five callbacks of many applications, in any order and with exact
repeats.  Every record builder first applies the end-of-application gate:
events whose time is later than the application's earliest end are ignored,
as a listener that stops at the end would ignore them.

Shuffles are keyed on the application (plus job or stage id where the record
needs it).  All per-application folds are hash aggregations with map-side
partial aggregation, so one application holding a large share of the events
is combined inside each input task before anything is shuffled.  The gate's
join to the per-application end times is left to adaptive execution: the end
table has one row per application, so it is broadcast when its measured size
is small and shuffled (with skew splitting of the event side) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import clean_text, epoch_ms_to_timestamp, job_status, metric_or_zero
from runledger.schemas import (
    APP_END,
    APP_START,
    APP_TOTALS,
    JOB_END,
    JOB_START,
    STAGE_COMPLETED,
    STAGE_METRIC_NAMES,
)

APP = "spark_app_id"
T_MS = "event_time_ms"
END_MS = "app_end_ms"


def _kind(name: str) -> Column:
    return F.col("kind") == F.lit(name)


def app_end_times(events: DataFrame) -> DataFrame:
    """Earliest APP_END time per application: ``(spark_app_id, app_end_ms)``."""
    return events.filter(_kind(APP_END)).groupBy(APP).agg(F.min(T_MS).alias(END_MS))


def gate_events(events: DataFrame, distinct: bool = True, ends: DataFrame | None = None) -> DataFrame:
    """Events kept by the end-of-application gate, with ``app_end_ms`` attached.

    An event is kept when its application has no end or its time is at or
    before the earliest end.  With ``distinct`` exact repeats are collapsed
    first, since a repeated delivery must not count twice.  ``ends`` are the
    end times to apply, by default those that the events themselves give.
    """
    rows = events.dropDuplicates() if distinct else events
    return rows.join(app_end_times(events) if ends is None else ends, APP, "left").filter(
        F.col(END_MS).isNull() | (F.col(T_MS) <= F.col(END_MS))
    )


def drop_after_app_end(events: DataFrame) -> DataFrame:
    """The kept lifecycle events, in the input schema (repeats preserved)."""
    return gate_events(events, distinct=False).drop(END_MS)


def app_start_records_from_kept(kept: DataFrame) -> DataFrame:
    """Application-start records from gated, de-duplicated events."""
    return kept.filter(_kind(APP_START)).select(
        F.col(APP).alias("app_id"),
        clean_text("app_name").alias("app_name"),
        F.col(T_MS).alias("time"),
    )


def app_start_records(events: DataFrame) -> DataFrame:
    """One ``(app_id, app_name, time)`` record per kept distinct APP_START event."""
    return app_start_records_from_kept(gate_events(events))


def stage_job_links_from_kept(kept: DataFrame) -> DataFrame:
    """Lowest job id whose kept start lists each (application, stage)."""
    return (
        kept.filter(_kind(JOB_START))
        .select(APP, "job_id", F.explode("stage_ids").alias("stage_id"))
        .filter(F.col("stage_id").isNotNull())
        .groupBy(APP, "stage_id")
        .agg(F.min("job_id").alias("spark_job_id"))
    )


def stage_job_links(events: DataFrame) -> DataFrame:
    """``(spark_app_id, stage_id, spark_job_id)``: each listed stage's parent job."""
    return stage_job_links_from_kept(gate_events(events, distinct=False))


def stage_records_from_kept(kept: DataFrame) -> DataFrame:
    """Flat stage records from gated, de-duplicated events (see ``stage_metrics``)."""
    stages = kept.filter(_kind(STAGE_COMPLETED))
    links = stage_job_links_from_kept(kept)
    joined = stages.join(links, [APP, "stage_id"], "left")
    return joined.select(
        APP,
        F.col("spark_job_id").cast("bigint").alias("spark_job_id"),
        "stage_id",
        "stage_attempt",
        clean_text("stage_name").alias("stage_name"),
        "num_tasks",
        *[metric_or_zero(F.col("metrics").getField(m)).alias(m) for m in STAGE_METRIC_NAMES],
        epoch_ms_to_timestamp(T_MS).alias("created_at"),
    )


def stage_metrics(events: DataFrame) -> DataFrame:
    """One flat record per kept distinct completed stage attempt.

    Failed and retried attempts each give a row.  Missing metrics are 0, a
    missing name is 'unknown', and the parent job is the lowest kept job
    start listing the stage (NULL when none lists it).
    """
    return stage_records_from_kept(gate_events(events))


def job_records_from_kept(kept: DataFrame) -> DataFrame:
    """Job records from gated events (see ``job_metrics``)."""
    ends = (
        kept.filter(_kind(JOB_END))
        .groupBy(APP, "job_id")
        .agg(F.min(F.struct(F.col(T_MS).alias("t"), F.col("job_result").alias("r"))).alias("e"))
    )
    starts = (
        kept.filter(_kind(JOB_START))
        .groupBy(APP, "job_id")
        .agg(
            F.max(
                F.struct(
                    F.col(T_MS).alias("t"),
                    F.when(F.col("stage_ids").isNotNull(), F.size("stage_ids")).alias("n"),
                )
            ).alias("s")
        )
        .withColumnRenamed(APP, "_s_app")
        .withColumnRenamed("job_id", "_s_job")
    )
    joined = ends.join(
        starts,
        (F.col(APP) == F.col("_s_app")) & F.col("job_id").eqNullSafe(F.col("_s_job")),
        "left",
    )
    end_ms = F.col("e.t")
    start_ms = F.coalesce(F.col("s.t"), end_ms)
    return joined.select(
        APP,
        F.col("job_id").alias("spark_job_id"),
        epoch_ms_to_timestamp(start_ms).alias("start_time"),
        epoch_ms_to_timestamp(end_ms).alias("end_time"),
        (end_ms - start_ms).alias("duration_ms"),
        F.col("s.n").cast("bigint").alias("num_stages"),
        job_status(F.col("e.r")).alias("status"),
        epoch_ms_to_timestamp(end_ms).alias("created_at"),
    )


def job_metrics(events: DataFrame) -> DataFrame:
    """Pair each job's earliest kept end with its latest kept start.

    A job that never ends gives no row; an end without a start uses the end
    time as the start (duration 0, ``num_stages`` NULL).  Status is
    'SUCCEEDED' only for the result 'JobSucceeded'.
    """
    return job_records_from_kept(gate_events(events, distinct=False))


def _app_fold(kept: DataFrame) -> DataFrame:
    """Per-application aggregation over gated distinct events.

    Produces the context (latest start and its cleaned name), the earliest
    end, both activity counters and the eight resource totals.  The counters
    and totals are one fixed-width hash aggregation over all events; the
    start, whose buffer holds a string, is picked by a separate aggregation
    over the few APP_START rows and joined back on the application.
    """
    stage = _kind(STAGE_COMPLETED)
    totals = [
        F.coalesce(
            F.sum(F.when(stage, metric_or_zero(F.col("metrics").getField(src)))), F.lit(0).cast("bigint")
        ).alias(total)
        for total, src in APP_TOTALS
    ]
    counters = kept.groupBy(APP).agg(
        F.min(F.when(_kind(APP_END), F.col(T_MS))).alias("end_ms"),
        F.count_if(_kind(JOB_START)).alias("total_jobs"),
        F.count_if(stage).alias("total_stages"),
        *totals,
    )
    starts = (
        kept.filter(_kind(APP_START))
        .groupBy(APP)
        .agg(F.min(F.struct((-F.col(T_MS)).alias("neg_t"), clean_text("app_name").alias("name"))).alias("start"))
    )
    return counters.join(starts, APP, "left")


def _context_columns() -> list[Column]:
    return [
        F.coalesce(F.col("start.name"), F.lit("unknown")).alias("app_name"),
        F.coalesce(-F.col("start.neg_t"), F.lit(0).cast("bigint")).alias("start_time_ms"),
    ]


def app_context(events: DataFrame) -> DataFrame:
    """Name and start time of every application with a kept event.

    The latest kept start wins (smallest cleaned name on a tie); without a
    start the name is 'unknown' and the start time 0.
    """
    return _app_fold(gate_events(events, distinct=False)).select(APP, *_context_columns())


def app_activity_counts(events: DataFrame) -> DataFrame:
    """Kept distinct job starts and completed stage attempts per application."""
    return _app_fold(gate_events(events)).select(APP, "total_jobs", "total_stages")


def app_resource_totals(events: DataFrame) -> DataFrame:
    """The eight resource totals over each application's kept distinct stage attempts."""
    return _app_fold(gate_events(events)).select(APP, *[t for t, _ in APP_TOTALS])


def application_records_from_kept(kept: DataFrame) -> DataFrame:
    """Application records from gated distinct events (see ``application_metrics``)."""
    fold = _app_fold(kept).filter(F.col("end_ms").isNotNull())
    ctx = fold.select("*", *_context_columns())
    start_ms = F.col("start_time_ms")
    return ctx.select(
        APP,
        "app_name",
        epoch_ms_to_timestamp(start_ms).alias("start_time"),
        epoch_ms_to_timestamp("end_ms").alias("end_time"),
        F.when(start_ms > 0, F.col("end_ms") - start_ms).otherwise(F.lit(0).cast("bigint")).alias("duration_ms"),
        "total_jobs",
        "total_stages",
        *[t for t, _ in APP_TOTALS],
        F.lit(True).alias("success_flag"),
        epoch_ms_to_timestamp("end_ms").alias("created_at"),
    )


def application_metrics(events: DataFrame) -> DataFrame:
    """One 17-column record per ended application; running applications give none.

    ``success_flag`` is always true: it records that the application ended.
    """
    return application_records_from_kept(gate_events(events))


def late_event_report(events: DataFrame) -> DataFrame:
    """Per application and kind, the events later than the application's first end."""
    ends = app_end_times(events)
    late = events.join(ends, APP, "inner").filter(F.col(T_MS) > F.col(END_MS))
    return late.groupBy(APP, "kind").agg(
        F.count(F.lit(1)).alias("dropped_rows"),
        F.max(F.col(T_MS) - F.col(END_MS)).alias("max_late_ms"),
    )


def open_jobs_report(events: DataFrame) -> DataFrame:
    """Jobs with a kept start and no kept end, and whether their application ended."""
    kept = gate_events(events, distinct=False)
    starts = (
        kept.filter(_kind(JOB_START))
        .groupBy(APP, "job_id")
        .agg(
            F.max(
                F.struct(
                    F.col(T_MS).alias("t"),
                    F.when(F.col("stage_ids").isNotNull(), F.size("stage_ids")).alias("n"),
                )
            ).alias("s"),
            F.max(F.col(END_MS).isNotNull()).alias("app_ended"),
        )
    )
    ends = (
        kept.filter(_kind(JOB_END))
        .select(F.col(APP).alias("_e_app"), F.col("job_id").alias("_e_job"))
        .distinct()
    )
    open_jobs = starts.join(
        ends,
        (F.col(APP) == F.col("_e_app")) & F.col("job_id").eqNullSafe(F.col("_e_job")),
        "left_anti",
    )
    return open_jobs.select(
        APP,
        "job_id",
        F.col("s.t").alias("start_ms"),
        F.col("s.n").cast("int").alias("listed_stages"),
        "app_ended",
    )


def skipped_stage_report(events: DataFrame) -> DataFrame:
    """Per job: stages listed at its start, how many completed, and how many never did.

    Kept events only.  A listed stage counts as completed when the
    application has a kept completion of that stage id (any attempt, whichever
    job ran it); the rest were skipped, as Spark skips stages whose shuffle
    output already exists, or their completions were lost.  ``job_ended``
    tells a finished job from one still running, whose stages may yet complete.
    """
    kept = gate_events(events, distinct=False)
    listed = (
        kept.filter(_kind(JOB_START))
        .select(APP, "job_id", F.explode("stage_ids").alias("stage_id"))
        .filter(F.col("stage_id").isNotNull())
        .distinct()
    )
    completed = (
        kept.filter(_kind(STAGE_COMPLETED) & F.col("stage_id").isNotNull())
        .select(APP, "stage_id")
        .distinct()
        .withColumn("_done", F.lit(True))
    )
    per_job = (
        listed.join(completed, [APP, "stage_id"], "left")
        .groupBy(APP, "job_id")
        .agg(F.count(F.lit(1)).alias("listed_stages"), F.count_if(F.col("_done").isNotNull()).alias("completed_stages"))
    )
    ended = (
        kept.filter(_kind(JOB_END))
        .select(F.col(APP).alias("_e_app"), F.col("job_id").alias("_e_job"))
        .distinct()
    )
    joined = per_job.join(
        ended, (F.col(APP) == F.col("_e_app")) & F.col("job_id").eqNullSafe(F.col("_e_job")), "left"
    )
    return joined.select(
        APP,
        "job_id",
        "listed_stages",
        "completed_stages",
        (F.col("listed_stages") - F.col("completed_stages")).alias("skipped_stages"),
        F.col("_e_app").isNotNull().alias("job_ended"),
    )
