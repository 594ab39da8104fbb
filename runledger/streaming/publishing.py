"""Publish streamed records into the stored tables, and correct what an earlier publish stored.

A stream can store a record before a later event changes or removes it: a late end of an application cuts off
what came after it. So each publish writes a ledger of the rows it stores, changes and withdraws. The ledger
tells the stream's own rows from all others: only its own are ever corrected.

The ledger of a publish is written before the tables change, and applying it twice equals applying it once. A
publish that was stopped is finished by the next one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.operators.merge import unseen_records
from runledger.plans.loads import RECORDS
from runledger.schemas import TABLE_KEYS, TABLE_SCHEMAS, column_names
from runledger.sources.tables import MetricStore
from runledger.streaming.batch_output import no_rows
from runledger.streaming.lifecycle_state import LifecycleUpdates

#: What a publish does with a key: store a new row, replace the stream's own row, or take it back.
STORE, CORRECT, WITHDRAW = "store", "correct", "withdraw"
TOTALS = "table_name string, rows_read bigint, rows_inserted bigint"


class Ledger:
    """The rows of one stored table that a stream has stored, by publish."""

    def __init__(self, store: MetricStore, root: str, table: str):
        self.store, self.root, self.table = store, f"{root}/{table}", table
        self.keys, self.columns = TABLE_KEYS[table], column_names(TABLE_SCHEMAS[table])

    def _folders(self, pattern: str) -> list[str]:
        return self.store._complete_folders(f"{self.root}/{pattern}/attempt=*")

    def _read(self, folders: list[str]) -> DataFrame:
        extra = [T.StructField("action", T.StringType()), T.StructField("version", T.LongType())]
        schema = T.StructType(TABLE_SCHEMAS[self.table].fields + extra)
        if not folders:
            return no_rows(self.store.spark, schema)
        return self.store.spark.read.schema(schema).option("basePath", self.root).parquet(*folders)

    def rows(self) -> DataFrame:
        """The stream's own rows as they stand in the stored table."""
        latest_first = Window.partitionBy(*self.keys).orderBy(F.col("version").desc())
        last = self._read(self._folders("version=*/run=*")).withColumn("_n", F.row_number().over(latest_first)).where("_n = 1")
        return last.where(F.col("action") != WITHDRAW).select(*self.columns)

    def record(self, run_id: str, current: DataFrame) -> None:
        """Write down what makes the table agree with the ``current`` records; once for each run."""
        if self._folders(f"version=*/run={run_id}"):
            return
        own = self.rows().persist()
        try:
            others = self.store.read(self.table).join(own.select(*self.keys), self.keys, "left_anti")
            wanted = unseen_records(others, current, self.table)
            side = lambda rows, name: rows.select(*self.keys, F.struct(*self.columns).alias(name))
            # Equal rows drop out: only what differs between the two is written.
            both = side(wanted, "new").join(side(own, "old"), self.keys, "full_outer")
            action = F.when(F.col("new").isNull(), WITHDRAW).when(F.col("old").isNull(), STORE).when(~F.col("new").eqNullSafe(F.col("old")), CORRECT)
            changes = both.select(F.coalesce("new", "old").alias("row"), action.alias("action")).where(F.col("action").isNotNull())
            path = f"{self.root}/version={len(self._folders('version=*/run=*')):08d}/run={run_id}/attempt={time.time_ns()}"
            changes.select("row.*", "action").write.parquet(path)
        finally:
            own.unpersist()

    def apply(self, run_id: str) -> None:
        """Bring the stored table to the state that the run wrote down. New rows are appended; corrections rewrite the table."""
        changes = self._read(self._folders(f"version=*/run={run_id}")[:1])
        rows = changes.where(F.col("action") != WITHDRAW).select(*self.columns)
        stored = self.store.read(self.table)
        if changes.where(F.col("action") != STORE).isEmpty():
            missing = rows.join(stored.select(*self.keys), self.keys, "left_anti").checkpoint(eager=True)
            if not missing.isEmpty():
                self.store.append(self.table, missing)
        else:
            rest = stored.join(changes.select(*self.keys), self.keys, "left_anti").select(*self.columns)
            self.store.replace(self.table, rest.unionByName(rows))


def publish_views(store: MetricStore, views: LifecycleUpdates, run_id: str) -> DataFrame:
    """Make the stored tables agree with the views' current records; report the totals so far.

    Returns ``(table_name, rows_read, rows_inserted)``: the records in the views, and the stored rows that
    come from them. Publish as often as needed, each time under a new ``run_id``; the same one again changes
    nothing and gives the same report. Rows that anyone else stored stay as they are, and so does a key that
    they hold. A publish that corrects rows writes a new copy of the table, so nobody else may write to it
    meanwhile.
    """
    root = f"{views.root}/_loads"
    report = lambda run: f"{root}/published/run={run}"
    done = {path.rsplit("=", 1)[1] for path in store._complete_folders(report("*"))}
    started = {path.rsplit("/run=", 1)[1].split("/")[0] for path in store._complete_folders(f"{root}/ledger/*/version=*/run=*/attempt=*")}
    kept = views.kept().persist()  # all records follow from these
    try:
        for run in [*sorted(started - done - {run_id}), *([run_id] if run_id not in done else [])]:
            totals = []
            for table, records in RECORDS.items():
                ledger, current = Ledger(store, f"{root}/ledger", table), records(kept)
                ledger.record(run, current)
                ledger.apply(run)
                totals.append((table, current.count(), ledger.rows().count()))
            store.spark.createDataFrame(totals, TOTALS).coalesce(1).write.mode("overwrite").parquet(report(run))
    finally:
        kept.unpersist()
    return store.spark.read.schema(TOTALS).parquet(report(run_id))
