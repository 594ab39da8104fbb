"""Incremental loads of arriving files, each file read once across stops and restarts.

Every loader is a ``foreachBatch`` function over a streaming DataFrame of
lines; the streaming query's checkpoint records which files were consumed,
and each micro-batch writes its report to a new attempt folder of its batch
id, of which readers keep the latest, so a restart neither skips nor repeats
a file.
Inserts are insert-only and keyed, and the rows to insert are written down
before they are appended, so a replayed micro-batch inserts nothing twice and
reports the same counts wherever it was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from runledger.functions import is_one_json_object
from runledger.plans.loads import load_driver_logs, load_landing_files_in_order
from runledger.sources import eventlog
from runledger.sources.tables import MetricStore
from runledger.streaming.lifecycle_state import LifecycleUpdates
from runledger.streaming.batch_output import read_batches, write_batch


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


LANDING_REPORT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
    ]
)
TABLE_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
    ]
)


def _read_reports(store: MetricStore, folder: str, schema: T.StructType) -> DataFrame:
    return read_batches(store.spark, f"{store.root}/{folder}", schema)


def _decisions(store: MetricStore, folder: str, batch_id: int) -> str:
    """Where a micro-batch keeps the rows that it chose to insert, so that a repeat reports them too."""
    return f"{store.root}/{folder}-decisions/{batch_id}"


class LandingFileLoad:
    """Load landing files as they arrive, in batch-number order, reporting per file."""

    REPORTS = "_loads/landing"

    def __init__(self, store: MetricStore):
        self.store = store

    def apply_batch(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        try:
            report = load_landing_files_in_order(self.store, lines, _decisions(self.store, self.REPORTS, batch_id))
            write_batch(report, f"{self.store.root}/{self.REPORTS}", batch_id)
        finally:
            lines.unpersist()

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _start(lines, self.apply_batch, checkpoint, available_now)

    def report(self) -> DataFrame:
        """Rows read, inserted and rejected per landing file loaded so far."""
        reports = _read_reports(self.store, self.REPORTS, LANDING_REPORT)
        return reports.drop("batch_id")


class DriverLogFileLoad:
    """Load driver logs as they arrive: keep bad lines aside, insert unseen records."""

    REPORTS = "_loads/driver_log"

    def __init__(self, store: MetricStore):
        self.store = store

    def apply_batch(self, lines: DataFrame, batch_id: int) -> None:
        report = load_driver_logs(self.store, lines, _decisions(self.store, self.REPORTS, batch_id))
        write_batch(report, f"{self.store.root}/{self.REPORTS}", batch_id)

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _start(lines, self.apply_batch, checkpoint, available_now)

    def report(self) -> DataFrame:
        """Records read and rows inserted per stored table over all runs."""
        reports = _read_reports(self.store, self.REPORTS, TABLE_REPORT)
        return reports.groupBy("table_name").agg(
            F.sum("rows_read").cast("bigint").alias("rows_read"),
            F.sum("rows_inserted").cast("bigint").alias("rows_inserted"),
        )


class EventLogFileLoad:
    """Fold arriving event-log files into lifecycle records; bad lines are kept aside.

    Two streaming queries read the same files: one decodes the lines into
    lifecycle events and feeds the fold (``LifecycleUpdates``),
    the other keeps lines that are not valid JSON in the store's rejects
    folder.  Each has its own checkpoint below ``checkpoint``.

    Lines come with their ``line_no``, or as ``stream_log_files`` reads them.
    """

    def __init__(self, store: MetricStore, updates: LifecycleUpdates):
        self.store = store
        self.updates = updates

    def _quarantine(self, lines: DataFrame, batch_id: int) -> None:
        if "line_no" not in lines.columns:
            # Only bad lines are moved whole; of the others, numbering needs no more than their place.
            bad = F.when(~is_one_json_object("line"), F.col("line"))
            lines = eventlog.number_lines(lines.withColumn("line", bad)).where(F.col("line").isNotNull())
        self.store.quarantine("eventlog", eventlog.bad_event_lines(lines), ["log_path", "line_no"])

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
        numbered = lines if "line_no" in lines.columns else lines.withColumn("line_no", F.lit(None).cast("bigint"))
        events = eventlog.as_lifecycle_events(eventlog.read_eventlog_events(numbered))
        return [
            self.updates.start(events, f"{checkpoint}/records", available_now),
            _start(lines, self._quarantine, f"{checkpoint}/rejects", available_now),
        ]


__all__ = ["LandingFileLoad", "DriverLogFileLoad", "EventLogFileLoad"]
