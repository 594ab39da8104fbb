"""Load jobs: build records from one kind of input and insert the unseen ones.

Every load is insert-only and idempotent: a record goes into its stored table
only when its key is complete and not yet stored, one record per key, so
running a load twice (or rerunning one that failed half way) inserts nothing
new.  Lines that cannot be loaded are kept aside in the store's rejects folder
with a reason, and the rest of the load goes on.

The rows to insert are fixed with ``checkpoint()`` (in the session's shared
checkpoint folder) before they are counted and appended.  Lifecycle folds are
also materialized once with ``checkpoint()`` because all three record sets
are built from the same gated events.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.operators.lifecycle import (
    app_context,
    application_records_from_kept,
    gate_events,
    job_records_from_kept,
    stage_records_from_kept,
)
from runledger.operators.merge import (
    _null_last,
    backfill_stage_job_ids,
    dedupe_stage_rows,
    earliest_created_order,
    lost_start,
    repair_starts,
    unseen_records,
)
from runledger.schemas import APPLICATION_TABLE, JOB_TABLE, METRIC_TABLES, STAGE_TABLE
from runledger.sources import driver_log, eventlog, landing
from runledger.sources.tables import MetricStore

LOAD_COLUMNS = ["table_name", "rows_read", "rows_inserted"]

#: How the records of each table follow from gated distinct events.
RECORDS = {
    APPLICATION_TABLE: application_records_from_kept,
    JOB_TABLE: job_records_from_kept,
    STAGE_TABLE: stage_records_from_kept,
}


def insert_records(
    store: MetricStore, table: str, records: DataFrame, order: list[Column] | None = None, decisions: str | None = None
) -> tuple[int, int]:
    """Insert the unseen records into ``table``; return (records read, rows inserted).

    The rows to insert are fixed first, then appended and counted, so a
    retried append writes exactly the same rows. With a folder ``decisions``
    they outlive this process: repeating the insert gives the same counts.
    """
    records = records.persist()
    try:
        rows_read = records.count()
        chosen = unseen_records(store.read(table), records, table, order)
        inserted = store.insert(table, chosen, decisions and f"{decisions}/{table}").count()
    finally:
        records.unpersist()
    return rows_read, inserted


def _report(store: MetricStore, rows: list[tuple]) -> DataFrame:
    schema = "table_name string, rows_read bigint, rows_inserted bigint"
    if rows and len(rows[0]) == 4:
        schema += ", rows_rejected bigint"
    return store.spark.createDataFrame(rows, schema)


def load_lifecycle_events(store: MetricStore, events: DataFrame) -> DataFrame:
    """Fold lifecycle events into records and insert the unseen ones into the three tables."""
    kept = gate_events(events).checkpoint(eager=True)
    rows = []
    for table, records in RECORDS.items():
        read, inserted = insert_records(store, table, records(kept))
        rows.append((table, read, inserted))
    return _report(store, rows)


def load_event_logs(store: MetricStore, lines: DataFrame) -> DataFrame:
    """Turn event-log lines of many applications into records and insert the unseen ones.

    Lines that are not valid JSON are kept aside with their path and number.
    """
    store.quarantine("eventlog", eventlog.bad_event_lines(lines), ["log_path", "line_no"])
    events = eventlog.as_lifecycle_events(eventlog.read_eventlog_events(lines))
    return load_lifecycle_events(store, events)


def _driver_log_order() -> list[Column]:
    return earliest_created_order(["log_path", "line_no"])


def load_driver_logs(store: MetricStore, lines: DataFrame, decisions: str | None = None) -> DataFrame:
    """Insert the application, job and stage records of tagged driver-log lines (``decisions``: see ``insert_records``)."""
    # The lines are read and checked once, by all cores even if they come in a few large files.
    tagged = lines.where(F.col("line").contains(driver_log.TAG)).repartition(store.spark.sparkContext.defaultParallelism)
    checked = driver_log.checked_lines(tagged).persist()
    try:
        store.quarantine("driver_log", driver_log.checked_rejects(checked), ["log_path", "line_no"])
        rows = []
        for table in METRIC_TABLES:
            records = driver_log.checked_records(checked, table)
            read, inserted = insert_records(store, table, records, _driver_log_order(), decisions)
            rows.append((table, read, inserted))
    finally:
        checked.unpersist()
    return _report(store, rows)


def landing_order() -> list[Column]:
    """Earliest created_at first (NULL last), then file name, then line number."""
    return earliest_created_order(["file_name", "line_no"])


def load_landing_lines(store: MetricStore, lines: DataFrame) -> DataFrame:
    """Load all landing lines as one batch; report rows read, inserted and rejected per table."""
    rejects = landing.landing_rejects(lines)
    store.quarantine("landing", rejects, ["file_name", "line_no"])
    rejected = {r["table_name"]: r["n"] for r in rejects.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for table in METRIC_TABLES:
        read, inserted = insert_records(store, table, landing.normalize_records(lines, table), landing_order())
        rows.append((table, read, inserted, int(rejected.get(table, 0))))
    return _report(store, rows)


def merge_landing_records(store: MetricStore, table: str, lines: DataFrame) -> DataFrame:
    """Insert one table's unseen landing records and return the stored table after the load."""
    insert_records(store, table, landing.normalize_records(lines, table), landing_order())
    return store.read(table)


def batch_number(file_name: Column) -> Column:
    """The ``<n>`` of a landing file named ``<kind>/batch-<n>.jsonl``."""
    return F.regexp_extract(file_name, r"batch-(\d+)", 1).try_cast("bigint")


def load_landing_files_in_order(store: MetricStore, lines: DataFrame, decisions: str | None = None) -> DataFrame:
    """Load landing lines file by file in batch order; report rows per file.

    A record is inserted when its key is complete, not stored, and not carried
    by a record of an earlier file or, in the same file, by one with an
    earlier ``created_at`` (then a lower line number).  The result does not
    depend on how files are grouped into calls.  ``decisions``: see
    ``insert_records``.
    """
    rejects = landing.landing_rejects(lines)
    store.quarantine("landing", rejects, ["file_name", "line_no"])
    per_file = lines.select("file_name").distinct()
    stats = [
        rejects.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_rejected")),
    ]
    order = [batch_number(F.col("file_name")), _null_last(F.col("created_at")), F.col("line_no")]
    for table in METRIC_TABLES:
        records = landing.normalize_records(lines, table)
        stats.append(records.groupBy("file_name").agg(F.count(F.lit(1)).alias(f"_read_{table}")))
        chosen = unseen_records(store.read(table), records, table, order, carry=["file_name"])
        chosen = store.insert(table, chosen, decisions and f"{decisions}/{table}")
        stats.append(chosen.groupBy("file_name").agg(F.count(F.lit(1)).alias(f"_ins_{table}")))
    report = per_file
    for s in stats:
        report = report.join(s, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    return report.select(
        "file_name",
        sum((F.coalesce(F.col(f"_read_{t}"), zero) for t in METRIC_TABLES), zero).alias("rows_read"),
        sum((F.coalesce(F.col(f"_ins_{t}"), zero) for t in METRIC_TABLES), zero).alias("rows_inserted"),
        F.coalesce(F.col("rows_rejected"), zero).alias("rows_rejected"),
    )


def dedupe_stored_stages(store: MetricStore) -> DataFrame:
    """Rewrite the stage table with one row per complete key and swap it in atomically."""
    store.replace(STAGE_TABLE, dedupe_stage_rows(store.read(STAGE_TABLE)))
    return store.read(STAGE_TABLE)


def backfill_stored_stage_job_ids(store: MetricStore, events: DataFrame) -> DataFrame:
    """Fill missing parent job ids of stored stage rows from lifecycle job starts."""
    from runledger.operators.lifecycle import stage_job_links

    updated = backfill_stage_job_ids(store.read(STAGE_TABLE), stage_job_links(events))
    store.replace(STAGE_TABLE, updated)
    return store.read(STAGE_TABLE)


def repair_stored_starts(store: MetricStore, events: DataFrame) -> DataFrame:
    """Complete stored application rows whose start was lost, from start events seen since.

    Only events of these applications are folded. If none has a start now, the table is not rewritten.
    """
    stored = store.read(APPLICATION_TABLE)
    lost = stored.where(lost_start()).select("spark_app_id").distinct()
    context = app_context(events.join(lost, "spark_app_id", "left_semi")).where(F.col("start_time_ms") > 0).checkpoint()
    if not context.isEmpty():
        store.replace(APPLICATION_TABLE, repair_starts(stored, context))
    return store.read(APPLICATION_TABLE)
