"""Near-duplicate documents by SimHash fingerprint.

A document's fingerprint has 64 bits: bit *i* is set when more than half of its word shingles have bit
*i* set in their hash. Documents whose fingerprints differ in a few bits are near copies.

Finding all such pairs is a range join. Each fingerprint is embedded as the number of set bits in each of
its 32 two-bit segments. The Manhattan distance of two embeddings is a lower bound of the bit distance, so
fingerprints within ``max_bits`` are within ``max_bits`` in the embedding too. The segments are dealt into
bands; at most ``max_bits`` bands can differ, so two near fingerprints agree in all the others. Every
fingerprint goes to one grid cell for each choice of bands that agree, and the exact bit distance is
checked inside the cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.components import connected_components
from runledger.llm.texts import byte_values, record_batch, spaced_words, written

_HASH_SEED = 42
_SLICE = 1 << 18


def _shingle_hashes(words: list[bytes], size: int) -> Iterator[int]:
    shifted = [words[k:] for k in range(size)] if len(words) >= size else [[b" ".join(words)]] if words else []
    digest = xxhash.xxh64_intdigest
    return (digest(b" ".join(shingle), _HASH_SEED) for shingle in zip(*shifted))


def simhash(words: list[bytes], size: int) -> int:
    """The fingerprint of a word sequence; 0 for no words."""
    hashes, total = _shingle_hashes(words, size), max(len(words) - size + 1, min(len(words), 1))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _SLICE):
        part = np.fromiter(hashes, "<u8", min(_SLICE, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` for each row; the fingerprint is a signed long."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = pa.schema([("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(spaced_words(t), shingle_words) for t in byte_values(batch.column("text"))]
            prints = record_batch(schema, [found]).column(0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), prints], names=["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _bands(count: int) -> list[int]:
    """Masks that deal the 32 two-bit segments into ``count`` bands."""
    return [sum(3 << (2 * s) for s in range(32) if s % count == band) for band in range(count)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _grid_cells(prints: DataFrame, max_bits: int, bands: int) -> DataFrame:
    """``(cell, fingerprint)``: one row for each choice of bands that two near fingerprints can agree in."""
    low, high, odd = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1), F.lit(0x5555555555555555)
    one, two = low.bitwiseXOR(high).bitwiseAND(odd), low.bitwiseAND(high).bitwiseAND(odd)
    masks = [_signed(sum(chosen)) for chosen in combinations(_bands(bands), bands - max_bits)]
    cells = F.array(*[F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    return prints.select("fingerprint", F.shiftleft(two, 1).bitwiseOR(one).alias("counts")).select(
        F.explode(cells).alias("cell"), "fingerprint"
    )


def _blocks(cells: DataFrame, block_rows: int) -> DataFrame:
    """Split cells of over ``block_rows`` fingerprints: each pair of blocks is compared on its own."""
    sizes = cells.groupBy("cell").count().where(F.col("count") > block_rows)
    parts = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.least("own", other) * F.col("parts") + F.greatest("own", other),
    )
    dealt = cells.join(sizes, "cell", "left").withColumn("parts", parts).withColumn("own", own)
    return dealt.select("cell", F.explode(pairs).alias("block"), "fingerprint")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning_links(points: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all near points of one cell, at most one for each point.

    Walks from point to point. A point that was reached is not compared again, so a dense group of near
    copies shrinks at once instead of costing all its pairs.
    """
    links, rest = [], points
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = _distance(rest, at) <= max_bits
            if near.any():
                found = rest[near]
                links.append((np.full(len(found), at), found))
                reached.extend(found)
                rest = rest[~near]
    return links


def _link_cells(keys: np.ndarray, points: np.ndarray, max_bits: int, small: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Links inside runs of equal keys. Small cells are compared together, row against shifted row."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    links = []
    for start, size in zip(starts[sizes > small], sizes[sizes > small]):
        links += _spanning_links(points[start : start + size], max_bits)
    few = np.repeat(sizes <= small, sizes)
    keys, points = keys[few], points[few]
    for shift in range(1, min(small, len(keys))):
        same = np.flatnonzero(keys[shift:] == keys[:-shift])
        if not len(same):
            break
        near = same[_distance(points[same], points[same + shift]) <= max_bits]
        links.append((points[near], points[near + shift]))
    if not links:
        return points[:0], points[:0]
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def near_links(prints: DataFrame, max_bits: int, bands: int, block_rows: int = 1_000_000) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints that connect exactly what lies within ``max_bits``."""
    cells = _blocks(_grid_cells(prints, max_bits, bands), block_rows)
    cells = cells.select(F.xxhash64("cell", "block").alias("cell"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        keys = points = np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            points = np.concatenate([points, batch.column(1).to_numpy()])
            ready = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last cell may go on in the next batch
            if ready:
                yield record_batch(schema, _link_cells(keys[:ready], points[:ready], max_bits))
                keys, points = keys[ready:], points[ready:]
        if len(keys):
            yield record_batch(schema, _link_cells(keys, points, max_bits))

    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(run, "a long, b long")


def simhash_groups(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    bands: int | None = None,
) -> DataFrame:
    """``(id_col, fingerprint, component_id)``: one row per document with its near-duplicate group.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest id of all documents that
    can be reached over links of at most ``max_bits`` differing bits, the document itself included.

    Words are lower-cased (A-Z) and lie between ASCII white space. A text of fewer words than a shingle is
    one shingle; null and empty texts have fingerprint 0 and link like any other. Rows with a null id get
    a group, whose id is null only if no member has one. Repeated rows come back as often as they stand in
    the input, and an empty table gives an empty result.

    Exact copies share one fingerprint, so only distinct fingerprints are compared. ``bands`` sets how fine
    the grid is; by default it follows the number of distinct fingerprints. It never changes the result.
    """
    prints = written(spark, fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.select("fingerprint").distinct()
    if bands is None:
        bands = max_bits + (2 if (n := distinct.count()) < 10**8 else 3 if n < 10**9 else 4)
    components = connected_components(spark, near_links(distinct, max_bits, bands))
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = first.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, in all its columns.

    ``options`` are those of ``simhash_groups``. Rows that share an id count as one document, and one of them
    stays. Rows without an id are told apart by their text and give way to documents with one.
    """
    by_text = F.xxhash64(text_col).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), by_text).alias("key"))
    groups = simhash_groups(spark, keyed.select("key", F.col("row").getField(text_col).alias("text")), "key", "text", **options)
    first = groups.where("key = component_id").select("key").distinct()
    kept = keyed.join(first, "key", "left_semi")
    place = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return kept.withColumn("place", place).where("place = 1").select("row.*")
