"""Running sums along time within a key, split so that no key lands in one task.

A running total per application over its whole history would normally be a
window partitioned by the application, which sends a long-running
application's entire history to one task.  Here the history is cut into time
buckets: each (key, bucket) is a window partition of bounded size, and the
totals of earlier buckets are added from a small per-bucket table (one row per
key and bucket), whose own running sum is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame, keys: list[str], time_col: str, value_col: str, bucket: Column, out: str = "running"
) -> DataFrame:
    """Add ``out`` = sum of ``value_col`` over rows of the same key with time <= this row's.

    ``df`` must hold one row per (key, time).  ``bucket`` is a column
    expression mapping the time to a coarse, monotone bucket (e.g. the hour).
    """
    with_bucket = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(time_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = with_bucket.groupBy(*keys, "_bucket").agg(F.sum(value_col).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset")
    )
    return (
        with_bucket.withColumn("_within", F.sum(value_col).over(in_bucket))
        .join(offsets, [*keys, "_bucket"], "inner")
        .withColumn(out, F.col("_offset") + F.col("_within"))
        .drop("_bucket", "_within", "_offset")
    )


def previous_values(
    df: DataFrame, group: str, order: list[str], value: str, k: int, bucket: Column, out: str = "previous"
) -> DataFrame:
    """Add ``out``: the ``value`` of up to ``k`` rows just before each row within its group, oldest first.

    ``bucket`` maps the order to a coarse, monotone bucket (e.g. the hour), so a window holds one bucket of
    a group, not the whole group. Rows early in a bucket also need values from before it. These come from a
    small table with the last ``k`` values of each bucket: the ``k`` buckets before hold at least ``k``
    values. ``order`` must make rows unique within a group, and ``value`` must not be null.
    """
    rows = df.withColumn("_bucket", bucket)
    by_bucket = Window.partitionBy(group, "_bucket")
    before = by_bucket.orderBy(*order).rowsBetween(-k, -1)
    from_end = F.row_number().over(by_bucket.orderBy(*[F.desc(c) for c in order]))
    last = rows.withColumn("_back", from_end).where(F.col("_back") <= k).groupBy(group, "_bucket")
    last = last.agg(F.sort_array(F.collect_list(F.struct((-F.col("_back")).alias("at"), F.col(value).alias("v")))).alias("_last"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(-k, -1)
    carried = last.select(group, "_bucket", F.flatten(F.collect_list("_last.v").over(earlier)).alias("_carried"))
    both = F.concat("_carried", F.collect_list(value).over(before))
    joined = rows.join(carried, [group, "_bucket"]).withColumn("_both", both)
    recent = F.slice("_both", F.greatest(F.size("_both") - k + 1, F.lit(1)), F.lit(k))
    return joined.withColumn(out, recent).drop("_bucket", "_carried", "_both")


def exact_medians(rows: DataFrame, keys: list[str], value: str, width: int = 4096) -> DataFrame:
    """``(*keys, n, median)``: the number of rows of each group and the exact median of a whole-number column.

    The median of an even number of rows is the mean of the two in the middle. No group is buffered: equal
    values are counted first, then values are grouped by ranges of ``width``. Running counts over the ranges
    show which ones hold the middle, and only their values are ranked. Keys may be null; the value must not.
    """
    counted = rows.groupBy(*keys, F.col(value).cast("bigint").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    counted = counted.withColumn("_range", F.floor(F.col("_v") / F.lit(width)))
    up_to = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = counted.groupBy(*keys, "_range").agg(F.sum("_c").alias("_c"))
    ranges = ranges.withColumn("_up_to", F.sum("_c").over(up_to)).withColumn("n", F.sum("_c").over(Window.partitionBy(*keys)))

    def holds_middle(last: Column) -> Column:
        """Whether ranks ``last - _c + 1`` to ``last`` include one of the two middle ranks."""
        first = last - F.col("_c")
        lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
        return ((first < lower) & (lower <= last)) | ((first < upper) & (upper <= last))

    middle = ranges.where(holds_middle(F.col("_up_to"))).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_r"), (F.col("_up_to") - F.col("_c")).alias("_before"), "n"
    )
    same = F.col("_range") == F.col("_r")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    within = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.join(middle, same).withColumn("_up_to", F.col("_before") + F.sum("_c").over(within))
    found = ranked.where(holds_middle(F.col("_up_to"))).groupBy(*keys, "n")
    return found.agg(((F.min("_v") + F.max("_v")) / F.lit(2.0)).alias("median"))
