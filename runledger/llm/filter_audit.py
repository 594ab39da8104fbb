"""What each filter of a cleaning chain removes, for every order in which the filters can run.

A document is described by its mask: the set of filters it fails. In a given order, the first filter of the
mask removes it. Orders are ranked as words in a dictionary, so all orders that begin with the same filters
have ranks side by side. For each mask and step, the orders in which that step removes the document therefore
form a few intervals of ranks. Adding a group's count at the start of each interval and taking it off at the
end, then adding up along the ranks, gives the totals of all orders from one table of counts by mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.llm.texts import byte_values, record_batch, written

_CAPITALS = bytes(range(65, 91))
_CONTINUATIONS = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"
COUNTS = ("documents", "good", "toxic")


def removal_intervals(n_filters: int) -> list[tuple[int, int, int, int]]:
    """``(mask, step, first, end)``: in the orders ranked from ``first`` up to ``end``, ``step`` removes the mask.

    Filter ``i`` is bit ``i`` of a mask; steps count from 1. Adjoining intervals are not merged.
    """
    found = []

    def extend(mask: int, rest: list[int], first: int) -> None:
        step, width = n_filters - len(rest) + 1, factorial(len(rest) - 1)
        for place, f in enumerate(rest):
            start = first + place * width
            if mask >> f & 1:
                found.append((mask, step, start, start + width))
            else:
                extend(mask, rest[:place] + rest[place + 1 :], start)

    for mask in range(1, 1 << n_filters):
        extend(mask, list(range(n_filters)), 0)
    return found


def audit_filters(spark: SparkSession, counts: DataFrame, filters: str) -> DataFrame:
    """One row for each part, order of the filters and step, from ``counts(part, mask, documents, good, toxic)``.

    ``filters`` has one letter for each filter, at most six, in alphabetical order; the first is bit 0 of
    ``mask``. A row says how many documents of the part are ``kept`` after the step, how many its filter has
    ``removed`` (``good_lost`` and ``toxic_lost`` of them), how many fail it but were removed earlier
    (``redundant``) and how many fail no other filter (``unique_fails``). ``shapley`` is what the filter
    removes in all orders together.

    A part and mask may stand in several rows. Parts keep all their rows where nothing is removed. Without
    counts the result is empty.
    """
    if len(filters) > 6 or sorted(set(filters)) != list(filters):
        raise ValueError("filters must be up to six different letters in alphabetical order")
    orders = ["".join(o) for o in permutations(filters)]
    intervals = spark.createDataFrame(removal_intervals(len(filters)), "mask int, step int, first int, end int")
    counts = counts.groupBy("part", F.col("mask").cast("int").alias("mask")).agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])
    counts = written(spark, counts, "mask-counts")

    ends = F.explode(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))))
    changes = counts.join(F.broadcast(intervals), "mask").select("part", "step", *COUNTS, ends.alias("at"))
    changes = changes.select("part", "step", "at.rank", *[(F.col(c) * F.col("at.sign")).alias(c) for c in COUNTS])
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    grid = counts.select("part").distinct().select("part", steps).select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"))
    changes = grid.select("*", *[F.lit(0).cast("long").alias(c) for c in COUNTS]).unionByName(changes).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS])
    along = Window.partitionBy("part", "step").orderBy("rank")  # a row for each order
    removed = changes.select("part", "step", "rank", *[F.sum(c).over(along).alias(c) for c in COUNTS]).where(F.col("rank") < len(orders))

    order = F.element_at(F.array(*map(F.lit, orders)), F.col("rank") + 1)
    removed = removed.withColumn("filter_order", order).withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    fails = F.explode(
        F.array(*[F.struct(F.lit(f).alias("filter"), F.col("mask").bitwiseAND(1 << i).cast("boolean").alias("fails"), (F.col("mask") == 1 << i).alias("alone")) for i, f in enumerate(filters)])
    )
    of_filter = counts.select("part", "documents", fails.alias("f")).groupBy("part", "f.filter").agg(
        F.sum("documents").alias("all"), *[F.sum(F.when(F.col(f"f.{c}"), F.col("documents")).otherwise(0)).alias(c) for c in ("fails", "alone")]
    )
    so_far = Window.partitionBy("part", "rank").orderBy("step")  # a row for each step
    in_all_orders = Window.partitionBy("part", "filter")  # a row for each order
    return removed.join(of_filter, ["part", "filter"]).select(
        "part",
        "filter_order",
        "step",
        (F.col("all") - F.sum("documents").over(so_far)).alias("kept"),
        F.col("documents").alias("removed"),
        (F.col("fails") - F.col("documents")).alias("redundant"),
        F.col("alone").alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(in_all_orders).alias("shapley"),
    )


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``(id, part, mask, text_key)``: which of four text rules each document fails, and a 128-bit hash of its text.

    Bit 0: under 200 words. Bit 1: less than half of the words are different. Bit 2: over 3 % of the
    characters are A-Z. Bit 3: has one of ``#$%&*|``. Words lie between ASCII white space. Null texts count
    as empty, a null part as the empty one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).alias("text"))
    schema = pa.schema([("mask", pa.int32()), ("text_key", pa.binary())])

    def mask(text: bytes) -> int:
        words = text.split()
        capitals = len(text) - len(text.translate(None, _CAPITALS))
        characters = len(text.translate(None, _CONTINUATIONS))
        failed = (len(words) < 200, 2 * len(set(words)) < len(words), 100 * capitals > 3 * characters, any(s in text for s in _SYMBOLS))
        return sum(f << i for i, f in enumerate(failed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in byte_values(batch.column("text"))]
            new = record_batch(schema, [map(mask, texts), [blake2b(t, digest_size=16).digest() for t in texts]])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), *new.columns], names=["id", "part", *schema.names])

    out = T.StructType([rows.schema["id"], rows.schema["part"], T.StructField("mask", T.IntegerType()), T.StructField("text_key", T.BinaryType())])
    return rows.mapInArrow(run, out)


def count_failures(spark: SparkSession, failures: DataFrame, labels: DataFrame, copies_bit: int) -> DataFrame:
    """Counts by part and mask for ``audit_filters``, with bit ``copies_bit`` set for copies of earlier texts.

    A copy has the text of a document with a smaller id, whatever happens to that one. Documents without an
    id are not copies. ``labels(id, good, toxic)`` marks documents; those it lacks are neither good nor toxic,
    and a document with several labels has each that one of them gives.
    """
    failures = written(spark, failures, "text-failures")
    originals = failures.groupBy("text_key").agg(F.min("id").alias("id")).where("id IS NOT NULL").select("text_key", "id", F.lit(True).alias("original"))
    marks = labels.groupBy("id").agg(F.max(F.col("good").cast("int")).alias("good"), F.max(F.col("toxic").cast("int")).alias("toxic"))
    copy = F.col("original").isNull() & F.col("id").isNotNull()
    # The id is part of the key, so that a text with many copies does not go to one task.
    return (
        failures.join(originals, ["text_key", "id"], "left")
        .join(marks, "id", "left")
        .groupBy("part", F.col("mask").bitwiseOR(F.when(copy, 1 << copies_bit).otherwise(0)).alias("mask"))
        .agg(F.count("*").alias("documents"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])
    )
