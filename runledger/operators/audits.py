"""Integrity audits of the insert-only metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.merge import complete_keys
from runledger.schemas import (
    APPLICATION_METRICS,
    APPLICATION_TABLE,
    JOB_TABLE,
    STAGE_TABLE,
    TABLE_KEYS,
    TABLE_SCHEMAS,
    column_names,
)

APP = "spark_app_id"


def duplicate_keys(table: DataFrame, table_name: str) -> DataFrame:
    """Keys of one table held by two or more rows, with copies and distinct variants."""
    keys = TABLE_KEYS[table_name]
    cols = column_names(TABLE_SCHEMAS[table_name])
    rows = table.filter(complete_keys(table, keys))
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("variants"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            F.lit(table_name).alias("table_name"),
            F.concat_ws("/", *[F.col(k).cast("string") for k in keys]).alias("key_text"),
            "copies",
            "variants",
        )
    )


def duplicate_key_audit(apps: DataFrame, jobs: DataFrame, stages: DataFrame) -> DataFrame:
    """Keys stored more than once in any of the three tables."""
    return (
        duplicate_keys(apps, APPLICATION_TABLE)
        .unionByName(duplicate_keys(jobs, JOB_TABLE))
        .unionByName(duplicate_keys(stages, STAGE_TABLE))
    )


def orphan_records_audit(apps: DataFrame, jobs: DataFrame, stages: DataFrame) -> DataFrame:
    """Job and stage rows without an application row, and stage rows whose job is not stored."""
    app_ids = apps.filter(F.col(APP).isNotNull()).select(APP).distinct().withColumn("_has_app", F.lit(True))
    job_keys = (
        jobs.filter(complete_keys(jobs, [APP, "spark_job_id"]))
        .select(APP, "spark_job_id")
        .distinct()
        .withColumn("_has_job", F.lit(True))
    )
    job_counts = jobs.filter(F.col(APP).isNotNull()).groupBy(APP).agg(F.count(F.lit(1)).alias("_jobs"))
    stage_counts = (
        stages.filter(F.col(APP).isNotNull())
        .join(job_keys, [APP, "spark_job_id"], "left")
        .groupBy(APP)
        .agg(
            F.count(F.lit(1)).alias("_stages"),
            F.count_if(F.col("spark_job_id").isNotNull() & F.col("_has_job").isNull()).alias(
                "stages_without_job"
            ),
        )
    )
    counts = job_counts.join(stage_counts, APP, "full_outer").join(app_ids, APP, "left")
    no_app = F.col("_has_app").isNull()
    zero = F.lit(0).cast("bigint")
    out = counts.select(
        APP,
        F.when(no_app, F.coalesce(F.col("_jobs"), zero)).otherwise(zero).alias("jobs_without_app"),
        F.when(no_app, F.coalesce(F.col("_stages"), zero)).otherwise(zero).alias("stages_without_app"),
        F.coalesce(F.col("stages_without_job"), zero).alias("stages_without_job"),
    )
    return out.filter(
        (F.col("jobs_without_app") > 0) | (F.col("stages_without_app") > 0) | (F.col("stages_without_job") > 0)
    )


def merge_conflicts_report(records: DataFrame, apps: DataFrame) -> DataFrame:
    """Landing application records whose key is already stored, and whether they match a stored row.

    ``records`` are normalized application records carrying ``file_name`` and
    ``line_no``.  Equality covers all 17 columns with NULL equal to NULL; it
    is a null-safe equi-join on the full row against the distinct stored rows,
    so a key stored many times never multiplies the records.
    """
    cols = column_names(APPLICATION_METRICS)
    stored = apps.filter(F.col(APP).isNotNull())
    stored_counts = stored.groupBy(APP).agg(F.count(F.lit(1)).alias("stored_rows"))
    distinct_stored = stored.select(*cols).distinct().select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        cond = term if cond is None else cond & term
    recs = records.filter(F.col(APP).isNotNull())
    same = recs.join(distinct_stored, cond, "left_semi").select("file_name", "line_no").withColumn(
        "same_as_stored", F.lit(True)
    )
    return (
        recs.join(stored_counts, APP, "inner")
        .join(same, ["file_name", "line_no"], "left")
        .select(
            APP,
            "file_name",
            "line_no",
            "stored_rows",
            F.coalesce(F.col("same_as_stored"), F.lit(False)).alias("same_as_stored"),
        )
    )
