"""Records emitted by the run that reads their events, and withdrawn if later events undo them.

The state is a table of the events that records can still follow from. Each micro-batch adds its events to the
state of the batch before, computes the records of both with the batch library's own functions, and writes the
difference: new records with ``change`` 1, withdrawn ones with -1. Spark does this as joins and aggregations
over fine keys, so no application is held by one task.

An event after the end of its application can never count again, because that end only moves back, so it
leaves the state at once. With ``lateness``, the events of a job leave it too once the latest event time read
exceeds the job's end by more than that; what stays is open jobs, jobs that ended lately, and one row for each
ended application.

State and changes go to a new folder for each attempt at a micro-batch. A batch repeated after a failure starts
from the same state, and readers count its latest attempt only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from runledger.operators import lifecycle
from runledger.schemas import APP_END, APP_START, JOB_END, JOB_START, LIFECYCLE_EVENTS
from runledger.streaming.batch_output import read_batches, remove_folder, write_batch

#: Kind of the one state row that holds the latest event time read.
CLOCK = "CLOCK"


class OpenRecords:
    """A stream of lifecycle events as current records; ``root`` is a folder of its own on shared storage.

    ``records`` turns events into records and must need only the named ``kinds`` of events and the ends of
    applications. ``release(state)``, if given, returns the rows of the state that may still matter.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        kinds: tuple[str, ...],
        records: Callable[[DataFrame], DataFrame],
        release: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark, self.root, self.kinds, self.records, self.release = spark, root, kinds, records, release
        self.own_states: dict[int, str] = {}  # state folders that this object wrote
        fields = records(spark.createDataFrame([], LIFECYCLE_EVENTS)).schema.fields
        self.columns = [f.name for f in fields]
        self.changes_schema = T.StructType([*fields, T.StructField("change", T.IntegerType())])

    def _states(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/state", LIFECYCLE_EVENTS)

    def _kept(self, events: DataFrame) -> DataFrame:
        """Distinct events that can still count, the earliest end of each application, and the clock."""
        ends = events.where(F.col("kind") == APP_END).groupBy("spark_app_id").agg(F.min("event_time_ms").alias("event_time_ms"))
        latest = events.agg(F.max("event_time_ms").alias("event_time_ms"))
        single = ends.withColumn("kind", F.lit(APP_END)).unionByName(latest.withColumn("kind", F.lit(CLOCK)), allowMissingColumns=True)
        others = lifecycle.gate_events(events.where(F.col("kind").isin(APP_END, *self.kinds))).where(F.col("kind") != APP_END)
        return others.select(*LIFECYCLE_EVENTS.names).unionByName(single, allowMissingColumns=True)

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch into the state of the batch before and write what changes."""
        before = self._states().where(F.col("batch_id") == batch_id - 1).select(*LIFECYCLE_EVENTS.names)
        now = self._kept(before.unionByName(events.select(*LIFECYCLE_EVENTS.names))).persist()
        try:
            old, new = self.records(before), self.records(now)
            added, withdrawn = new.exceptAll(old).withColumn("change", F.lit(1)), old.exceptAll(new).withColumn("change", F.lit(-1))
            write_batch(added.unionByName(withdrawn), f"{self.root}/changes", batch_id)
            self.own_states[batch_id] = write_batch(self.release(now) if self.release else now, f"{self.root}/state", batch_id)
            # A repeated batch starts from the state just before it, so older ones are of no use.
            remove_folder(self.spark, self.own_states.pop(batch_id - 2, None))
        finally:
            now.unpersist()

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run over a streaming frame of lifecycle events; ``checkpoint`` remembers what was read."""
        writer = events.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def changes(self) -> DataFrame:
        """All records reported (``change`` 1) and withdrawn (-1), with the ``batch_id`` that did so."""
        return read_batches(self.spark, f"{self.root}/changes", self.changes_schema)

    def current(self) -> DataFrame:
        """The records that stand, with as many copies as the batch functions give."""
        standing = self.changes().groupBy(*self.columns).agg(F.sum("change").cast("int").alias("copies")).where("copies > 0")
        return standing.select(*self.columns, F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("col")

    def state(self) -> DataFrame:
        """The events that the latest micro-batch left in the state, without the clock."""
        states = self._states()
        last = states.agg(F.max("batch_id").alias("batch_id"))
        return states.join(F.broadcast(last), "batch_id").where(F.col("kind") != CLOCK).drop("batch_id")


def app_start_stream(spark: SparkSession, root: str) -> OpenRecords:
    """Application starts, each reported by the run that reads it and withdrawn by an earlier end."""
    return OpenRecords(spark, root, (APP_START,), lifecycle.app_start_records)


def job_stream(spark: SparkSession, root: str, lateness: dt.timedelta | None = None) -> OpenRecords:
    """Job records, each reported by the run that reads the job's end.

    With ``lateness`` the state of ended jobs is released. Records stay right as long as neither a further
    event of a released job arrives nor an end of its application that drops one of its events. Without it,
    events may be late by any time and all job events are kept.
    """

    def release(state: DataFrame) -> DataFrame:
        clock = state.where(F.col("kind") == CLOCK).select((F.col("event_time_ms") - int(lateness.total_seconds() * 1000)).alias("horizon"))
        ended = state.where(F.col("kind") == JOB_END).groupBy("spark_app_id", "job_id").agg(F.min("event_time_ms").alias("end_ms"))
        done = ended.join(F.broadcast(clock), F.col("end_ms") < F.col("horizon")).select(F.col("spark_app_id").alias("app"), F.col("job_id").alias("job"))
        of_job = (F.col("spark_app_id") == F.col("app")) & F.col("job_id").eqNullSafe(F.col("job")) & F.col("kind").isin(JOB_START, JOB_END)
        return state.join(done, of_job, "left_anti")

    return OpenRecords(spark, root, (JOB_START, JOB_END), lifecycle.job_metrics, release if lateness is not None else None)
