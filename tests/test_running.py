"""Values of the rows before a row, on groups too large for one partition."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from runledger.operators.running import previous_values


def test_previous_values_equal_a_plain_window(spark):
    at = F.timestamp_seconds(1_704_067_200 + F.pmod(F.xxhash64("id"), F.lit(2_000_000)))
    name = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("n"), F.col("id") % 50_000))
    rows = spark.range(1_000_000).select("id", name.alias("name"), at.alias("at"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)).alias("v"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        found = previous_values(rows, "name", ["at", "id"], "v", 5, F.date_trunc("hour", "at"), "previous")
        plain = F.collect_list("v").over(Window.partitionBy("name").orderBy("at", "id").rowsBetween(-5, -1))
        both = found.withColumn("plain", plain)
        counts = both.agg(F.count("*"), F.count_if(F.col("plain") == F.col("previous"))).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(counts) == (1_000_000, 1_000_000)
