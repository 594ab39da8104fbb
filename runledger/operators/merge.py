"""Insert-only keyed merges and table maintenance.

A merge inserts a source record only when its key is complete (no NULL part)
and absent from the stored table; stored rows never change.  Within one load,
several records may carry the same key: the first by a caller-given order
wins.  Picking that record is a hash aggregation with ``min_by`` (partial
aggregation per task, so a key repeated millions of times is combined before
the shuffle), and the absence test is a left anti-join on the key columns,
planned by adaptive execution (broadcast only when the measured key set is
small), after the stored keys are narrowed to the applications the load
touches.  Loading the same records again inserts nothing, so a failed load can
simply be rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import epoch_ms_to_timestamp
from runledger.schemas import STAGE_TABLE, TABLE_KEYS, TABLE_SCHEMAS, column_names


def complete_keys(df: DataFrame, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def first_per_key(records: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """One record per key: the smallest by ``order`` (a list of sort-key columns).

    Implemented as ``min_by`` over a struct, which Spark aggregates partially
    in each task; ties in ``order`` are broken on the record's own columns so
    the choice is deterministic.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    sort_key = F.struct(*order, *[_null_last(F.col(c)) for c in columns if c not in keys])
    return (
        records.groupBy(*keys)
        .agg(F.min_by(payload, sort_key).alias("_rec"))
        .select("_rec.*")
    )


def _null_last(c: Column) -> Column:
    return F.struct(c.isNull(), c)


def earliest_created_order(extra: list[str] = ()) -> list[Column]:
    """Earliest ``created_at`` first (NULL last), then the given columns ascending (NULL last)."""
    return [_null_last(F.col("created_at"))] + [_null_last(F.col(c)) for c in extra]


def unseen_records(
    stored: DataFrame,
    records: DataFrame,
    table: str,
    order: list[Column] | None = None,
    carry: list[str] = (),
) -> DataFrame:
    """Records of ``table``'s shape whose complete key is not yet stored, one per key.

    ``carry`` names extra record columns (e.g. the source file) kept on the
    chosen record, after the table's columns.
    """
    keys = TABLE_KEYS[table]
    columns = column_names(TABLE_SCHEMAS[table])
    candidates = first_per_key(
        records.filter(complete_keys(records, keys)),
        keys,
        order if order is not None else earliest_created_order(),
        columns + [c for c in carry if c not in columns],
    )
    # Only stored keys of applications this load touches can match.  The touched
    # ids are few for an incremental load, so adaptive execution broadcasts them
    # and the stored key columns are filtered in the scan tasks, before any shuffle.
    touched = candidates.select(keys[0]).distinct()
    stored_keys = stored.select(*keys).filter(complete_keys(stored, keys)).join(touched, keys[0], "left_semi")
    return candidates.join(stored_keys, keys, "left_anti")


def merge_result(stored: DataFrame, records: DataFrame, table: str, order: list[Column] | None = None) -> DataFrame:
    """The table as a merge would leave it: stored rows plus unseen records."""
    columns = column_names(TABLE_SCHEMAS[table])
    return stored.select(*columns).unionByName(unseen_records(stored, records, table, order).select(*columns))


def dedupe_stage_rows(stages: DataFrame) -> DataFrame:
    """One stored stage row per complete key: earliest created_at (NULL last),
    then most non-NULL columns, then smallest spark_job_id (NULL last), then
    the smallest by the remaining columns in table order."""
    keys = TABLE_KEYS[STAGE_TABLE]
    columns = column_names(TABLE_SCHEMAS[STAGE_TABLE])
    filled = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in columns)
    order = [_null_last(F.col("created_at")), -filled, _null_last(F.col("spark_job_id"))]
    return first_per_key(stages.filter(complete_keys(stages, keys)), keys, order, columns)


def backfill_stage_job_ids(stages: DataFrame, links: DataFrame) -> DataFrame:
    """Fill NULL ``spark_job_id`` of stage rows from ``(spark_app_id, stage_id, spark_job_id)`` links.

    Non-NULL parent ids never change; rows without a link keep NULL.
    """
    columns = column_names(TABLE_SCHEMAS[STAGE_TABLE])
    lk = links.select(
        F.col("spark_app_id").alias("_l_app"),
        F.col("stage_id").alias("_l_stage"),
        F.col("spark_job_id").alias("_l_job"),
    )
    joined = stages.join(
        lk, (F.col("spark_app_id") == F.col("_l_app")) & (F.col("stage_id") == F.col("_l_stage")), "left"
    )
    return joined.select(
        *[
            F.coalesce(F.col("spark_job_id"), F.col("_l_job")).alias(c) if c == "spark_job_id" else F.col(c)
            for c in columns
        ]
    )


def lost_start() -> Column:
    """Whether an application record was stored without its start."""
    return F.col("start_time").isNull() | (F.unix_micros("start_time") == 0)


def repair_starts(applications: DataFrame, context: DataFrame) -> DataFrame:
    """Give application rows without a start the one in ``context(spark_app_id, app_name, start_time_ms)``.

    Their duration follows from it, if they have an end, and their name if it was missing or 'unknown'. All
    other rows and columns stay, as do rows whose application has no start in ``context`` either.
    """
    known = context.where(F.col("start_time_ms") > 0).select(
        F.col("spark_app_id").alias("_app"), F.col("app_name").alias("_name"), F.col("start_time_ms").alias("_ms"), epoch_ms_to_timestamp("start_time_ms").alias("_start")
    )
    joined = applications.join(known.where(F.col("_start").isNotNull()), (F.col("spark_app_id") == F.col("_app")) & lost_start(), "left")
    found = F.col("_app").isNotNull()
    repaired = {
        "app_name": F.when(found & (F.col("app_name").isNull() | (F.col("app_name") == "unknown")), F.col("_name")).otherwise(F.col("app_name")),
        "start_time": F.when(found, F.col("_start")).otherwise(F.col("start_time")),
        "duration_ms": F.when(found & F.col("end_time").isNotNull(), F.unix_millis("end_time") - F.col("_ms")).otherwise(F.col("duration_ms")),
    }
    return joined.select(*[repaired.get(c, F.col(c)).alias(c) for c in applications.columns])
