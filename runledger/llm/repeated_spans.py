"""Remove long passages that stand more than once in a corpus.

Every run of ``window`` words is an edge of a de Bruijn graph. Counting all edges would move as many rows as
the corpus has words, so edges are compacted first. The anchor of an edge is the smallest hash among its
short runs of words; neighbouring edges mostly share it and form a path. Each path is one row:

* An anchor that occurs once rules out all its edges: equal edges have equal anchors.
* A path that occurs again, with all its edges, is repeated as a whole.
* Where paths with the same anchor branch, the documents are read again at their coordinates and the single
  edges of one path of each kind are compared.

Paths and edges are compared together with their anchor, 128 bits of hash in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.texts import record_batch, written

SPACE = r"[ \t-\r]+"
ANCHOR_WORDS = 8
_BASE = 0x9E3779B97F4A7C15
#: Hashes are ranked by their upper bits, equal ones by their place in the batch.
_PLACE_BITS = 28


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, put together from runs of 1, 2, 4, ... words."""
    if len(hashes) < size:
        return hashes[:0]
    block, width, out, done = hashes, 1, None, 0
    while True:
        factor = np.uint64(pow(_BASE, width, 1 << 64))
        if size & width:
            out = block if out is None else out[: len(block) - done] * factor + block[done:]
            done += width
        if done == size:
            return _mixed(out)
        block = block[:-width] * factor + block[width:]
        width *= 2


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - size + width], values[size - width :]) if size > width else values


def _edges(words: pa.ListArray, window: int) -> tuple[np.ndarray, ...]:
    """Row, position in the row, place of the anchor, its hash and the edge's hash, for every edge of a batch."""
    sizes = np.diff(words.offsets.to_numpy())
    hashes = words.flatten().to_numpy().view(np.uint64)
    edges = _runs(hashes, window)
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    first = np.r_[0, np.cumsum(sizes)]
    at = np.flatnonzero(row[: len(edges)] == row[window - 1 :]) if len(edges) else np.empty(0, np.int64)
    if not len(at):  # edges must not reach into the next document
        return at, at, at, at, at
    size = min(ANCHOR_WORDS, window)
    short = _runs(hashes, size)
    ranked = short >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | np.arange(len(short), dtype=np.uint64)
    place = (_smallest(ranked, window - size + 1)[at] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    return row[at], at - first[row[at]], place, short[place].view(np.int64), edges[at]


def _word_hashes(text: Column) -> Column:
    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), ""), lambda w: F.xxhash64(w))


def _paths(texts: DataFrame, window: int) -> DataFrame:
    """``(id, text_key, start, n, anchor, path)``: runs of ``n`` edges that share one place as anchor."""
    schema = pa.schema([(c, pa.int64()) for c in ("start", "n", "anchor", "path")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, at, place, anchor, edge = _edges(batch.column("words"), window)
            if not len(row):
                continue
            starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            path = np.add.reduceat(_mixed(edge), starts).view(np.int64)
            values = record_batch(schema, [at[starts], np.diff(np.r_[starts, len(row)]), anchor[starts], path])
            who = pa.array(row[starts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(who), batch.column("text_key").take(who), *values.columns],
                names=["id", "text_key", *schema.names],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    hashed = texts.select("id", "text_key", _word_hashes(F.col("text")).alias("words"))
    return hashed.mapInArrow(run, f"id {id_type}, text_key long, start long, n long, anchor long, path long")


def _same_text(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["text_key"] == b["text_key"])


def _branch_edges(texts: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """``(id, text_key, start, anchor, edge)``: the single edges of ``paths``, read from the documents."""
    wanted = paths.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("parts"))
    joined = texts.join(wanted, _same_text(texts, wanted)).select(texts["id"], texts["text_key"], "text", "parts")
    joined = joined.select("id", "text_key", "parts", _word_hashes(F.col("text")).alias("words"))
    schema = pa.schema([(c, pa.int64()) for c in ("start", "anchor", "edge")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, at, _, anchor, edge = _edges(batch.column("words"), window)
            first = np.searchsorted(row, np.arange(batch.num_rows))
            parts = batch.column("parts")
            spans = parts.flatten()
            begin = spans.field("start").to_numpy() + np.repeat(first, np.diff(parts.offsets.to_numpy()))
            size = spans.field("n").to_numpy()
            chosen = np.repeat(begin - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
            values = record_batch(schema, [at[chosen], anchor[chosen], edge[chosen].view(np.int64)])
            who = pa.array(row[chosen])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(who), batch.column("text_key").take(who), *values.columns],
                names=["id", "text_key", *schema.names],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    return joined.mapInArrow(run, f"id {id_type}, text_key long, start long, anchor long, edge long")


def repeated_ranges(spark: SparkSession, texts: DataFrame, window: int) -> DataFrame:
    """``(id, text_key, ranges)``: word ranges of ``texts(id, text_key, text)`` covered by repeated edges."""
    paths = written(spark, _paths(texts, window), "paths")
    anchors = paths.groupBy("anchor").agg(F.count("*").alias("seen"), (F.min("path") != F.max("path")).alias("branches"))
    anchors = anchors.where("seen > 1").drop("seen")
    again = written(spark, paths.join(anchors, "anchor"), "paths")
    kinds = again.groupBy("anchor", "path").agg(F.count("*").alias("copies"))
    whole = again.join(kinds.where("copies > 1").select("anchor", "path"), ["anchor", "path"])
    whole = whole.select("id", "text_key", "start", (F.col("start") + F.col("n") - 1 + window).alias("end"))
    one = again.where("branches").groupBy("anchor", "path").agg(*[F.first(c).alias(c) for c in ("id", "text_key", "start", "n")])
    edges = written(spark, _branch_edges(texts, one, window), "edges")
    twice = edges.groupBy("anchor", "edge").agg(F.count("*").alias("copies")).where("copies > 1")
    single = edges.join(twice.select("anchor", "edge"), ["anchor", "edge"])
    single = single.select("id", "text_key", "start", (F.col("start") + window).alias("end"))
    return whole.unionByName(single).groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def remove_repeated_spans(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35
) -> DataFrame:
    """``(id_col, n_words, n_removed, kept_text)`` for each row of ``docs``.

    Words lie between ASCII white space. Each word goes that is covered by a run of ``window`` words which
    also starts anywhere else, in the same document or another; all copies go. ``kept_text`` has the other
    words, joined by single spaces.

    Null and empty texts have no words. Repeated rows are copies of each other, so their long passages go.
    Rows with a null id are handled like any other, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    ranges = repeated_ranges(spark, texts, window)
    joined = texts.join(ranges, _same_text(texts, ranges), "left").select(texts["id"], "text", "ranges")
    schema = pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])

    def clean(text: str | None, ranges: list[dict] | None) -> tuple[int, int, str]:
        words = (text or "").encode().split()
        kept, last = [], 0
        for r in sorted(ranges or (), key=lambda r: r["start"]):
            kept += words[last : r["start"]]
            last = max(last, r["end"])
        kept += words[last:]
        return len(words), len(words) - len(kept), b" ".join(kept).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [clean(t, r) for t, r in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist())]
            new = record_batch(schema, zip(*rows) if rows else [[]] * 3)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *new.columns], names=[id_col, *schema.names])

    id_type = texts.schema["id"].dataType.simpleString()
    return joined.mapInArrow(run, f"`{id_col}` {id_type}, n_words long, n_removed long, kept_text string")
