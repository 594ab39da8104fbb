"""Per-micro-batch output folders that a replay never overwrites.

A micro-batch replayed after a failure writes its output again into a new
``batch_id=<n>/attempt=<t>`` folder; readers keep, for every batch id, only
the latest attempt whose write was finished.  Nothing already written is
removed, and a replayed batch is still counted once. Only a caller that wrote a
folder itself may ask to remove it.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.sources.tables import complete_folders


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> str:
    """Write one micro-batch's rows to a fresh attempt folder, split by ``partition_by`` if given; return its path."""
    path = f"{root}/batch_id={batch_id}/attempt={time.time_ns()}"
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
    return path


def remove_folder(spark: SparkSession, written: str | None) -> None:
    """Remove a folder that ``write_batch`` returned to the caller in this run."""
    if written:
        path = spark._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark knows to be empty, so that joins with it cost nothing and start no Python workers."""
    return spark.range(0).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_batches(spark: SparkSession, root: str, schema: T.StructType, parts: Sequence[str] = ()) -> DataFrame:
    """All micro-batches' rows, each batch from its latest attempt; ``batch_id`` is added.

    ``parts`` names the folders to read of batches that were split, such as ``kind=APP_END``. Only the chosen
    folders are listed and read, so that Spark knows how large they are before it plans a join.
    """
    latest = {}
    for folder in complete_folders(spark, f"{root}/batch_id=*/attempt=*"):
        batch, attempt = folder.rsplit("/attempt=", 1)
        latest[batch] = max(latest.get(batch, 0), int(attempt))
    folders = [f"{batch}/attempt={attempt}" for batch, attempt in latest.items()]
    if parts:
        chosen = set(folders)
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/batch_id=*/attempt=*/{{{','.join(parts)}}}")
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
        folders = [f.getPath().toString() for f in found or [] if f.getPath().getParent().toString() in chosen]
    added = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.LongType())]
    if not folders:
        return no_rows(spark, T.StructType([*schema.fields, added[0]]))
    rows = spark.read.schema(T.StructType([*schema.fields, *added])).option("basePath", root).parquet(*folders)
    return rows.select(*schema.names, "batch_id")
