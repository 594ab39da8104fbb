"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

Each node stands for a distinct sequence of first turns. Two conversations reach the same node if they begin
with the same turns, so a node is named by a 128-bit hash of its prefix. The hashes of all prefixes of a
conversation are running sums over its turns. The turns are sorted over the whole cluster and summed within
each partition; a conversation that continues in the next partition gets what came before added afterwards,
so no conversation has to fit into one task.

Identical conversations collapse into one sequence with a weight before anything is counted. Sequences that
other ones continue are found by an anti-join; those left are the leaves. Every count of a node is then a sum
over the sequences that pass through it, which Spark adds up partially before each shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.texts import record_batch, written

#: Odd multipliers of the two running hashes; the turn at place i is multiplied by the i-th power.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_KEY = ["depth", "a", "b"]
_SUMS = pa.schema([(c, pa.int64()) for c in ("conv_id", "part", "depth", "a", "b", "before_a", "before_b", "words", "words_before")])
_COLUMNS = ", ".join(f"{name} long" for name in _SUMS.names)


def _summed_batch(batch: pa.RecordBatch, part: int, last: tuple | None) -> tuple[pa.RecordBatch, tuple]:
    """Running depth, hashes and words of sorted turns. ``last``: conversation and sums where the last batch ended."""
    conv, *turn_hashes, words = (batch.column(c).to_numpy() for c in ("conv_id", "h1", "h2", "words"))
    new = np.r_[True, conv[1:] != conv[:-1]]
    starts, run = np.flatnonzero(new), np.cumsum(new) - 1
    base = last[1] if last and last[0] == conv[0] else (0, 0, 0, 0)
    depth = np.arange(len(conv)) - starts[run] + 1 + np.where(run == 0, base[0], 0)
    sums = [depth]
    terms = [h.view(np.uint64) * np.power(f, depth.astype(np.uint64)) for h, f in zip(turn_hashes, _FACTORS)]
    for term, carried in zip([*terms, words.astype(np.uint64)], base[1:]):
        total = np.cumsum(term, dtype=np.uint64)
        total -= (total - term)[starts][run]
        total[run == 0] += np.uint64(carried)
        sums += [total, total - term]
    depth, a, before_a, b, before_b, all_words, words_before = (x.view(np.int64) for x in sums)
    out = record_batch(_SUMS, [conv, np.full(len(conv), part), depth, a, b, before_a, before_b, all_words, words_before])
    return out, (conv[-1], (int(depth[-1]), *(int(x[-1]) for x in (sums[1], sums[3], sums[5]))))


def _sums_within_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, last = TaskContext.get().partitionId(), None
    for batch in batches:
        if batch.num_rows:
            out, last = _summed_batch(batch, part, last)
            yield out


def _carried(ends: DataFrame) -> dict[tuple[int, int], tuple[int, int, int, int]]:
    """What came before each part of the conversations that lie in several partitions.

    Partitions are sorted, so only the first and the last conversation of each can continue elsewhere: the
    driver gets at most two rows for each partition.
    """
    parts = F.array_sort(F.collect_list(F.struct("part", "end")))
    before = {}
    for conv, runs in ends.groupBy("conv_id").agg(parts.alias("runs")).where(F.size("runs") > 1).toLocalIterator():
        depth, hashes, words = 0, [0, 0], 0
        for part, end in runs:
            before[conv, part] = (depth, *hashes, words)
            shift = [pow(int(f), depth, 1 << 64) for f in _FACTORS]
            hashes = [(h + s * x) % (1 << 64) for h, s, x in zip(hashes, shift, (end.a, end.b))]
            depth, words = depth + end.depth, words + end.words
    return before


def _prefixes(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """One row for each turn: the prefix that ends with it, the prefix before, and the words of both."""
    order = ["conv_id", "turn", "role", "h1", "h2"]
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        text[0].alias("role"),
        F.xxhash64(*text).alias("h1"),
        F.xxhash64(F.lit("second"), *text).alias("h2"),
        F.regexp_count(text[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    in_order = written(spark, hashed, "turns").repartitionByRange(*order).sortWithinPartitions(*order)
    sums = written(spark, in_order.select("conv_id", "h1", "h2", "words").mapInArrow(_sums_within_partitions, _COLUMNS), "prefixes")
    before = _carried(sums.groupBy("conv_id", "part").agg(F.max(F.struct("depth", "a", "b", "words")).alias("end")))
    if not before:
        return sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convs = np.array([conv for conv, _ in before])
        for batch in batches:
            columns = [c.to_numpy().copy() for c in batch.columns]
            conv, part, depth, a, b, before_a, before_b, words, words_before = columns
            continued = np.flatnonzero(np.isin(conv, convs))
            for key in set(zip(conv[continued].tolist(), part[continued].tolist())):
                rows = continued[(conv[continued] == key[0]) & (part[continued] == key[1])]
                n, *hashes, n_words = before[key]
                for pair, factor, h in zip(((a, before_a), (b, before_b)), _FACTORS, hashes):
                    for column in pair:
                        moved = column[rows].view(np.uint64) * np.uint64(pow(int(factor), n, 1 << 64)) + np.uint64(h)
                        column[rows] = moved.view(np.int64)
                depth[rows] += n
                words[rows] += n_words
                words_before[rows] += n_words
            yield record_batch(_SUMS, columns)

    return written(spark, sums.mapInArrow(run, _COLUMNS), "prefixes")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    A digest needs all ids of a node in order. They are sorted over the cluster and joined to long pieces
    where they lie, so that the task that reads a node's pieces gets few rows and keeps none of them.
    """
    key = lambda columns: zip(*(c.to_pylist() for c in columns))

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*k, g[0][1], ",".join(str(i) for _, i in g)) for k, x in groupby(zip(key(batch.columns[:3]), batch.column("conv_id").to_pylist()), lambda r: r[0]) for g in [list(x)]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*_KEY, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, seen = None, None
        for batch in batches:
            done = []
            for k, ids in zip(key(batch.columns[:3]), batch.column("ids").to_pylist()):
                if k == node:
                    seen.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, seen.hexdigest()))
                node, seen = k, sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*_KEY, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, seen.hexdigest())], names=[*_KEY, "ends_sha256"])

    ids = ends.select(*_KEY, "conv_id").repartitionByRange(*_KEY, "conv_id").sortWithinPartitions(*_KEY, "conv_id")
    pieces = ids.mapInArrow(join_ids, "depth long, a long, b long, first long, ids string")
    return pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of ``turns(conv_id, turn, role, text)``, the root included.

    ``conv_id`` is the smallest conversation that begins with the sequence, ``depth`` its number of turns;
    the two name a node. ``parent_conv_id`` (null at the root) with ``depth - 1`` names its parent.
    ``n_convs`` conversations begin with it, ``n_children`` nodes continue it by one turn, and ``n_leaves``
    nodes of its subtree have no children. ``saved_tokens`` is the number of words that need no second
    reading if the turns of its subtree are read once for all conversations that share them.
    ``ends_sha256`` is a digest of the conversations that end here.

    ``turn`` may have any type with an order; nulls come first, and equal turns are ordered by role and the
    hash of their text. Null roles and texts count as empty. Turns without a ``conv_id`` belong to no
    conversation and are left out. ``conversations(conv_id)`` may name conversations that have no turns; they
    end at the root. Without any conversation the result is empty.
    """
    prefixes = _prefixes(spark, turns)
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_KEY, "words")).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        listed = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        turnless = listed.join(ends, "conv_id", "left_anti").select("conv_id", *[F.lit(0).cast("long").alias(c) for c in (*_KEY, "words")])
        ends = ends.unionByName(turnless)
    ends = written(spark, ends, "conversation-ends")

    # Identical conversations become one sequence, named by the smallest of them.
    sequences = ends.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("words").alias("all_words"))
    sequences = written(spark, sequences, "sequences")
    steps = prefixes.drop("part").join(sequences.select("conv_id"), "conv_id", "left_semi")
    continued = steps.select((F.col("depth") - 1).alias("depth"), F.col("before_a").alias("a"), F.col("before_b").alias("b")).distinct()
    leaves = sequences.join(continued, _KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weights = sequences.join(leaves, "conv_id", "left").select("conv_id", "weight", "all_words", F.coalesce("leaf", F.lit(0)).alias("leaf"))
    none = F.lit(0).cast("long")
    root = weights.select("conv_id", *[none.alias(c) for c in _SUMS.names[2:]], "weight", "all_words", "leaf")
    steps = written(spark, steps.join(weights, "conv_id").unionByName(root), "weighted-prefixes")

    nodes = steps.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("all_words")).alias("words_read"),
        F.first("before_a").alias("before_a"),
        F.first("before_b").alias("before_b"),
        F.first("words_before").alias("words_before"),
    )
    nodes = written(spark, nodes, "nodes")
    # A sequence owns the nodes named after it: all from some depth on. So the words of a subtree, each node
    # counted once, are the owned words of the sequences through its top, apart from what the owner has above.
    owners = nodes.groupBy("conv_id").agg(F.min("words_before").alias("words_above"))
    owned = steps.join(owners, "conv_id").groupBy(*_KEY).agg(F.sum(F.col("all_words") - F.col("words_above")).alias("owned_words"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before_a").alias("a"), F.col("before_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("before_a"), F.col("b").alias("before_b"), F.col("conv_id").alias("parent_conv_id"))
    repeated = F.col("words_read") - F.col("n_convs") * F.col("words_before")
    once = F.col("owned_words") + F.col("words_above") - F.col("words_before")
    return (
        nodes.join(owned, _KEY)
        .join(owners, "conv_id")
        .join(children, _KEY, "left")
        .join(_end_digests(ends), _KEY, "left")
        .join(parents, ["depth", "before_a", "before_b"], "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
            "n_convs",
            F.coalesce("n_children", none).alias("n_children"),
            "n_leaves",
            (repeated - once).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
