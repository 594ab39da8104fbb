"""Stored metric tables.

The three metric tables are plain Parquet tables registered in the Spark
catalog under a caller-chosen namespace.  They are only ever appended to,
except for the two maintenance jobs (de-duplication and job-id backfill) which
write a complete new copy and then swap the table's location in the catalog,
so readers see either the old or the new table and never a half-written one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from runledger.schemas import (
    APPLICATION_TABLE,
    JOB_TABLE,
    METRIC_TABLES,
    STAGE_TABLE,
    TABLE_KEYS,
    TABLE_SCHEMAS,
    column_names,
)

TABLE_COMMENTS = {
    APPLICATION_TABLE: "One row per finished Spark application",
    JOB_TABLE: "One row per finished Spark job",
    STAGE_TABLE: "One row per completed Spark stage attempt",
}

# Column comments: units differ between run time (ms) and CPU time (ns).
COLUMN_COMMENTS = {
    "duration_ms": "Wall-clock duration in milliseconds",
    "executor_run_time": "Executor run time in milliseconds",
    "executor_cpu_time": "Executor CPU time in nanoseconds",
    "total_executor_run_time": "Summed executor run time in milliseconds",
    "total_executor_cpu_time": "Summed executor CPU time in nanoseconds",
    "success_flag": "True once the application has ended",
    "created_at": "Event time of the record",
}


def read_parquet_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of Parquet files)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders whose write was finished, in order of their names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def _ddl_columns(table: str) -> str:
    cols = []
    for field in TABLE_SCHEMAS[table].fields:
        comment = COLUMN_COMMENTS.get(field.name)
        text = f"`{field.name}` {field.dataType.simpleString()}"
        if comment:
            text += " COMMENT '" + comment.replace("'", "\\'") + "'"
        cols.append(text)
    return ", ".join(cols)


class MetricStore:
    """The three metric tables of one namespace.

    ``root`` is a shared folder (HDFS, object store or a cluster file system);
    each table starts at ``<root>/<table>``.  The tables are external, so
    dropping the namespace never deletes data.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str):
        self.spark = spark
        self.namespace = namespace
        self.root = root.rstrip("/")

    def qualified(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def create_tables(self) -> DataFrame:
        """Create the namespace and the three tables if absent; return ``SHOW TABLES``."""
        spark = self.spark
        # The namespace folder lives under the store's root, not the session's warehouse folder.
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION '{self.root}/_namespace'")
        for table in METRIC_TABLES:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({_ddl_columns(table)}) "
                f"USING parquet COMMENT '{TABLE_COMMENTS[table]}' "
                f"LOCATION '{self.root}/{table}'"
            )
            keys = ",".join(TABLE_KEYS[table])
            spark.sql(
                f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES "
                f"('metric.key' = '{keys}', 'metric.write' = 'insert-only')"
            )
        return spark.sql(f"SHOW TABLES IN `{self.namespace}`")

    def describe(self, table: str) -> DataFrame:
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}")

    def read(self, table: str) -> DataFrame:
        """Scan a stored table (column pruning and filter pushdown apply).

        The table's file listing is refreshed first: appends made from another
        session (a streaming micro-batch runs in a cloned session) are not
        visible through this session's cached listing otherwise.
        """
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def seed(self, table: str, rows: DataFrame) -> None:
        """Append existing rows, e.g. when migrating an older copy of a table."""
        self.append(table, rows)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows in table column order, balanced into evenly sized files."""
        ordered = rows.select(*column_names(TABLE_SCHEMAS[table]))
        ordered.hint("rebalance").write.insertInto(self.qualified(table))
        self.spark.catalog.refreshTable(self.qualified(table))

    def insert(self, table: str, chosen: DataFrame, decision: str | None = None) -> DataFrame:
        """Append rows that are not stored yet, and return them.

        ``decision`` is a folder of its own for this insert. The rows are written there before the append. If
        the insert is repeated after a stop, they are the ones first chosen, also where the append had been
        done by then; only what is still missing is appended.
        """
        if decision is None:
            rows, missing = (chosen.checkpoint(eager=True),) * 2
        elif earlier := self._complete_folders(f"{decision}/attempt=*"):
            rows = self.spark.read.schema(chosen.schema).parquet(earlier[0])
            keys = TABLE_KEYS[table]
            missing = rows.join(self.read(table).select(*keys), keys, "left_anti").checkpoint(eager=True)
        else:
            path = f"{decision}/attempt={time.time_ns()}"
            chosen.write.parquet(path)
            rows = missing = self.spark.read.schema(chosen.schema).parquet(path)
        if not missing.isEmpty():
            self.append(table, missing)
        return rows

    def _complete_folders(self, pattern: str) -> list[str]:
        return complete_folders(self.spark, pattern)

    def replace(self, table: str, rows: DataFrame) -> str:
        """Write a complete new copy of ``table`` and swap the catalog location to it.

        The new copy goes to a fresh folder beside the table; the previous
        folder is left for the caller's retention policy.  Returns the new
        location.
        """
        location = f"{self.root}/{table}-v{uuid.uuid4().hex[:12]}"
        ordered = rows.select(*column_names(TABLE_SCHEMAS[table]))
        ordered.hint("rebalance").write.mode("errorifexists").parquet(location)
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")
        return location


    # Rejected input lines, kept aside per source with their reason -------------

    def rejects_path(self, source: str) -> str:
        return f"{self.root}/_rejects/{source}"

    def quarantine(self, source: str, rejects: DataFrame, key: list[str]) -> None:
        """Append rejected lines not kept aside before (by ``key``), so a rerun adds nothing."""
        path = self.rejects_path(source)
        # An empty dataset with the rejects' schema, written only if none exists yet.
        rejects.limit(0).write.mode("ignore").parquet(path)
        known = self.spark.read.schema(rejects.schema).parquet(path).select(*key)
        rejects.join(known, key, "left_anti").write.mode("append").parquet(path)

    def rejects(self, source: str) -> DataFrame:
        return self.spark.read.parquet(self.rejects_path(source))


def read_metric_table(store: MetricStore, table: str) -> DataFrame:
    """Scan one stored metric table of a namespace."""
    return store.read(table)


def create_metric_tables(spark: SparkSession, namespace: str, root: str) -> MetricStore:
    """Create the namespace and its three metric tables if absent."""
    store = MetricStore(spark, namespace, root)
    store.create_tables()
    return store


def read_stored_tables(store: MetricStore) -> dict[str, DataFrame]:
    return {t: store.read(t) for t in (APPLICATION_TABLE, JOB_TABLE, STAGE_TABLE)}
