"""Language-model scores of documents against the rest of the corpus.

The model counts single words and word pairs over all documents. The stupid-backoff score of a word is the
share of its pair among all pairs with the same first word, or a fixed fraction of the word's own frequency
where no other document has the pair. A document's own pairs are not counted for it, otherwise every text
would look familiar.

Every word and every pair counts as itself, however rare. The counts of frequent words and pairs, which a
sample of the texts suggests, are held by each task; so what many documents share never meets in one task.
All other pairs of the documents are joined to a table of pair counts, and rare words, by a 64-bit hash, to a
table of word counts. A word that occurs only once has no pair that another document could have, so its pairs
need no look-up; a bitmap of the rare words that occur again tells most such words apart.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.llm.texts import byte_values, record_batch, spaced_words, written

BACKOFF = 0.4
_ID_BITS = 24
_START = 1
#: Set in the hashes of rare words, which makes them negative; the numbers of frequent words are positive.
_RARE = -(1 << 63)
#: Bits of the bitmap of rare words that occur again: 16 MB.
_MARKS = 1 << 27
#: Keys that spread the documents' sums over all tasks. Short ones take less room in a shuffle.
_SPREAD = 1 << 20


@dataclass(frozen=True)
class _Held:
    """What each task knows: frequent words in the order of their numbers, and frequent pairs in ascending order."""

    words: pa.StringArray
    pairs: np.ndarray
    pair_counts: np.ndarray | None = None
    word_counts: np.ndarray | None = None
    total: int = 1
    marks: np.ndarray | None = None

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of some packed pairs are held, and where."""
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return self.pairs[at] == keys, at

    def occurs_once(self, words: np.ndarray) -> np.ndarray:
        """Which words surely occur once in all texts; a few more may do so."""
        place = words & (_MARKS - 1)
        return (words < 0) & (self.marks[place >> 6] >> (place & 63) & 1 == 0)


def _frequent(spark: SparkSession, texts: DataFrame, held_words: int, held_pairs: int, sample_texts: int) -> _Held:
    """The words and pairs that a sample of the texts holds most often. The choice changes speed, not scores."""
    share = sample_texts / max(texts.count(), 1)
    sample = written(spark, texts.sample(share, seed=1) if share < 1 else texts, "sample")
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(chain.from_iterable(map(spaced_words, byte_values(batch.column("text")))))
            yield record_batch(schema, [[w.decode() for w in found], list(found.values())])

    counted = sample.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(held_words).select("word").toArrow()["word"]
    words = pa.array(top.to_pylist(), pa.string())
    # A pair that stands first in the order of keys is always there, so that the list is never empty.
    shared = spark.sparkContext.broadcast(_Held(words, np.zeros(1, np.int64)))
    pairs = _pairs(sample, shared).where("second = 0").groupBy("first").agg(F.count("*").alias("n")).where("n > 1")
    keys = pairs.orderBy(F.desc("n"), "first").limit(held_pairs).select("first").toArrow()["first"].to_numpy()
    shared.destroy()
    return _Held(words, np.sort(np.r_[0, keys]))


def _neighbours(texts: pa.Array, frequent: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts in order: the place of the text, the key of the word before, and the word's own key.

    The key is the number of a frequent word, and the hash of any other, which is negative. The words are those
    of ``spaced_words``.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    row, words = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
    number = pc.index_in(words, value_set=frequent.cast(words.type))
    second = pc.fill_null(number, 0).to_numpy().astype(np.int64) + _START + 1
    others = words.filter(pc.is_null(number)).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.array([xxhash.xxh64_intdigest(word, 42) for word in others], np.uint64).view(np.int64) | _RARE
    second[pc.is_null(number).to_numpy(zero_copy_only=False)] = np.where(others == b"", 0, hashes)
    row, second = row[second != 0], second[second != 0]  # white space at either end leaves an empty word
    first = np.roll(second, 1)
    first[np.r_[True, row[1:] != row[:-1]][: len(row)]] = _START
    return row, first, second


def _counts(texts: DataFrame, held: Broadcast) -> DataFrame:
    """``(key, n)``: how often each word occurs, by its number or hash, and each held pair.

    The places of the held pairs follow the numbers of the words. The number of texts with words stands at the
    start of a text, that of all words at 0.
    """
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.value
        words, pairs = np.zeros(_START + 1 + len(known.words), np.int64), np.zeros(len(known.pairs), np.int64)
        for batch in batches:
            _, first, second = _neighbours(batch.column("text"), known.words)
            words += np.bincount(second[second > 0], minlength=len(words))
            words[[0, _START]] += len(second), np.count_nonzero(first == _START)
            both, n = np.unique((first << _ID_BITS | second)[(first | second) > 0], return_counts=True)
            is_held, at = known.places(both)
            pairs[at[is_held]] += n[is_held]
            yield record_batch(schema, np.unique(second[second < 0], return_counts=True))
        counts = np.r_[words, pairs]
        at = np.flatnonzero(counts)
        yield record_batch(schema, [at, counts[at]])

    return texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _with_counts(counts: DataFrame, held: _Held) -> _Held:
    """The held words and pairs with their counts over all texts, and the marks of rare words that occur again."""
    n_words = _START + 1 + len(held.words)
    found = counts.where("key >= 0").toArrow()  # at most one row for each held word and pair
    known = np.zeros(n_words + len(held.pairs), np.int64)
    known[found["key"].to_numpy()] = found["n"].to_numpy()
    word_counts = np.maximum(known[:n_words], 1)
    total, word_counts[0] = int(word_counts[0]), 1

    place = F.col("key").bitwiseAND(F.lit(_MARKS - 1))
    bits = counts.where("key < 0 AND n > 1").select(F.shiftright(place, 6).alias("cell"), F.expr("shiftleft(1L, int(key & 63))").alias("bit"))
    cells = bits.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()  # no more than the bitmap has
    marks = np.zeros(_MARKS >> 6, np.int64)
    marks[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return replace(held, pair_counts=known[n_words:], word_counts=word_counts, total=total, marks=marks)


def _counted_rows(*columns: np.ndarray) -> list[np.ndarray]:
    """The distinct rows of some columns, and how often each occurs."""
    order = np.lexsort(columns)
    ordered = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in ordered])
    starts = np.flatnonzero(new)
    return [*(c[starts] for c in ordered), np.diff(np.r_[starts, len(order)])]


def _pairs(texts: DataFrame, held: Broadcast) -> DataFrame:
    """``(id, first, second, n, score)``: how often each pair of neighbouring words stands in a document.

    Two frequent words are packed into ``first``, and ``second`` is 0; this halves what the shuffle writes.
    Pairs whose counts the task holds, or that have a word that occurs only once, are scored there: one row for
    each document has their number and the sum of their logarithms, with a ``first`` of its own and 1 as
    ``second``, which no pair has.
    """
    schema = pa.schema([("first", pa.int64()), ("second", pa.int64()), ("n", pa.int32()), ("score", pa.float64())])

    def scored(key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are held, and the scores of these."""
        known = held.value
        is_held, at = known.places(key)
        if known.pair_counts is None:
            return np.zeros(len(key), bool), np.zeros(0)
        key, n, others = key[is_held], n[is_held], known.pair_counts[at[is_held]] - n[is_held]
        first, second = (known.word_counts[k] for k in (key >> _ID_BITS, key & ((1 << _ID_BITS) - 1)))
        backed_off = np.log(BACKOFF / known.total * second)
        return is_held, n * np.where(others > 0, np.log(np.maximum(others, 1) / first), backed_off)

    def unshared(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs stand in no other place and have a second word of known count, and the scores of these."""
        known = held.value
        if known.marks is None:
            return np.zeros(len(first), bool), np.zeros(0)
        is_alone = known.occurs_once(second) | known.occurs_once(first) & (second > 0)
        return is_alone, np.log(BACKOFF / known.total * known.word_counts[np.maximum(second[is_alone], 0)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unique = TaskContext.get().partitionId() << 33
        for whole in batches:
            found = _neighbours(whole.column("text"), held.value.words)
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                part = slice(*np.searchsorted(found[0], (start, start + 1000)))
                row, first, second = found[0][part] - start, found[1][part], found[2][part]
                is_alone, alone_scores = unshared(first, second)
                alone_row = row[is_alone]
                row, first, second = (c[~is_alone] for c in (row, first, second))
                rare = (first | second) < 0
                keys, n = np.unique((row << 2 * _ID_BITS | first << _ID_BITS | second)[~rare], return_counts=True)
                rare_second, rare_first, rare_row, rare_n = _counted_rows(second[rare], first[rare], row[rare])
                packed, packed_row = keys & ((1 << 2 * _ID_BITS) - 1), keys >> 2 * _ID_BITS
                is_held, log_scores = scored(packed, n)
                held_row, left = np.r_[packed_row[is_held], alone_row], ~is_held
                docs = np.unique(held_row)
                sums = np.r_[n[is_held], np.ones(len(alone_row))], np.r_[log_scores, alone_scores]
                held_n, held_score = (np.bincount(held_row, x, batch.num_rows)[docs] for x in sums)
                columns = [
                    np.r_[packed[left], rare_first, unique + np.arange(len(docs))],
                    np.r_[np.zeros(left.sum(), np.int64), rare_second, np.ones(len(docs), np.int64)],
                    np.r_[n[left], rare_n, held_n.astype(np.int64)],
                    pa.concat_arrays([pa.nulls(left.sum() + len(rare_n), pa.float64()), pa.array(held_score, pa.float64())]),
                ]
                unique += len(docs)
                new = record_batch(schema, columns)
                who = batch.column("id").take(pa.array(np.r_[packed_row[left], rare_row, docs]))
                yield pa.RecordBatch.from_arrays([who, *new.columns], names=["id", *schema.names])

    fields = [T.StructField("first", T.LongType(), False), T.StructField("second", T.LongType(), False), T.StructField("n", T.IntegerType()), T.StructField("score", T.DoubleType())]
    return texts.mapInArrow(run, T.StructType([texts.schema["id"], *fields]))


def score_documents(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    held_words: int = 200_000,
    held_pairs: int = 500_000,
    sample_texts: int = 10_000,
) -> DataFrame:
    """``(id_col, n_words, log_score, perplexity)``: one row for each id.

    ``log_score`` is the sum of the natural logarithms of the scores of all words, ``perplexity`` the
    inverse of their geometric mean. Words are lower-cased (A-Z) and lie between ASCII white space.

    Null and empty texts have no words: their ``n_words`` and ``log_score`` are 0 and their ``perplexity``
    is null. Rows with the same id count as one document, rows with a null id too. An empty table gives an
    empty result. Each task holds up to ``held_words`` words (at most 16 million) and ``held_pairs`` pairs
    that are the most frequent in about ``sample_texts`` texts; the result does not depend on them.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held = _frequent(spark, texts, held_words, held_pairs, sample_texts)
    chosen = spark.sparkContext.broadcast(held)
    counts = written(spark, _counts(texts, chosen).where("n > 1 OR key >= 0"), "word-counts")
    chosen.destroy()
    held = _with_counts(counts, held)
    table = pa.table([pa.array(range(len(held.word_counts))), pa.array(np.log(held.word_counts))], names=["word", "log_n"])
    shared = spark.sparkContext.broadcast(held)  # bounded by held_words, held_pairs and the size of the bitmap

    # Both sides of the join use the same columns of the documents' pairs, so that Spark shuffles them once.
    pairs = _pairs(texts, shared).repartition("first", "second")
    who = F.xxhash64("id")
    pair_counts = pairs.groupBy("first", "second").agg(
        F.sum("n").alias("n_all"), (F.min(who) != F.max(who)).alias("seen"), F.max("score").isNotNull().alias("done")
    ).where("seen OR done")
    packed, done, seen = F.col("second") == 0, F.col("done"), F.col("seen")
    first = F.when(packed, F.shiftright("first", _ID_BITS)).otherwise(F.col("first"))
    second = F.when(packed, F.col("first").bitwiseAND(F.lit((1 << _ID_BITS) - 1))).otherwise(F.col("second"))
    others = F.col("n_all") - F.col("n")
    # A seen pair is divided by the count of its first word; otherwise the count of the second word is a factor.
    looked_up = pairs.join(pair_counts, ["first", "second"], "left").select(
        "id",
        "n",
        F.when(done, 0).when(seen, first).otherwise(second).alias("word"),
        F.when(done, 0).when(seen, -F.col("n")).otherwise(F.col("n")).alias("power"),
        F.when(done, F.col("score")).otherwise(F.col("n") * F.when(seen, F.log(others)).otherwise(F.lit(math.log(BACKOFF / held.total)))).alias("log_score"),
    )
    rare = F.col("word") < 0
    # What needs no further look-up is kept by document, under a key that no hash of a rare word equals.
    key = F.when(rare, F.col("word")).otherwise(F.xxhash64("id").bitwiseAND(F.lit(_SPREAD - 1)))
    known = F.when(rare, 0.0).otherwise(F.col("power") * F.col("log_n"))
    sums = (
        looked_up.join(F.broadcast(spark.createDataFrame(table)), "word", "left")  # held_words + 2 rows
        .groupBy("id", key.alias("key"))
        .agg(F.sum("n").alias("n"), F.sum(F.when(rare, F.col("power")).otherwise(0)).alias("power"), F.sum(F.col("log_score") + known).alias("log_score"))
    )
    rare_counts = counts.where("key < 0").select("key", F.col("n").alias("n_rare"))
    scored = (
        sums.join(rare_counts, "key", "left")
        .groupBy("id")
        .agg(F.sum("n").alias("n_words"), F.sum(F.col("log_score") + F.col("power") * F.log(F.coalesce("n_rare", F.lit(1)))).alias("log_score"))
    )
    everyone = docs.select(F.col(id_col).alias("id_all")).distinct()
    return everyone.join(scored, F.col("id_all").eqNullSafe(F.col("id")), "left").select(
        F.col("id_all").alias(id_col),
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
        F.exp(-F.col("log_score") / F.col("n_words")).alias("perplexity"),
    )
