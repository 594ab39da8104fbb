"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term. A factorization machine also gives every pair of terms a
weight, the product of their factor vectors, so that an insult next to the mention of a group can count
more than the two apart.

The terms of a text are its distinct words and their first bytes, hashed into a fixed number of slots. The
model is fitted on a bounded sample of labelled texts and holds only slots that tell the classes apart, so
it has a fixed size however large the corpus is. Scoring reads every text in full, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.texts import byte_values, packed_texts, plain_words, record_batch, row_and

SLOT_BITS = 20
STEM_BYTES = 5


def term_slots(text: bytes | None) -> np.ndarray:
    """Distinct hash slots of the words of a text and of the words' beginnings."""
    words = set(plain_words(text))
    terms = words | {b"^" + w[:STEM_BYTES] for w in words if len(w) > STEM_BYTES}
    return np.unique(np.fromiter(map(crc32, terms), np.uint32, len(terms)) >> np.uint32(32 - SLOT_BITS))


@dataclass
class FactorizationMachine:
    """``place[slot]`` is the row of a slot in ``weights`` and ``factors``, or -1 for slots left out."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, slots: np.ndarray) -> float:
        """Probability from 0 to 1 that a text with these slots is toxic."""
        rows = self.place[slots]
        rows = rows[rows >= 0]
        v = self.factors[rows]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        margin = self.bias + float(self.weights[rows].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _telling_slots(texts: list[np.ndarray], labels: np.ndarray, least_texts: int, least_z: float) -> np.ndarray:
    """Slots that occur in enough texts and whose toxic share differs clearly from that of all texts."""
    size = 1 << SLOT_BITS
    seen = np.bincount(np.concatenate([*texts, np.empty(0, np.uint32)]), minlength=size)
    toxic = [t for t, y in zip(texts, labels) if y]
    bad = np.bincount(np.concatenate([*toxic, np.empty(0, np.uint32)]), minlength=size)
    share = labels.mean() if len(labels) else 0.0
    z = (bad - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    return np.flatnonzero((seen >= least_texts) & (np.abs(z) >= least_z))


def fit(
    texts: list[np.ndarray],
    labels: np.ndarray,
    factors: int = 4,
    epochs: int = 6,
    rate: float = 0.1,
    decay: float = 1e-4,
    least_texts: int = 4,
    least_z: float = 4.0,
    seed: int = 7,
) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss. Without both classes the model returns the share of toxic texts."""
    rng = np.random.default_rng(seed)
    chosen = _telling_slots(texts, labels, least_texts, least_z)
    place = np.full(1 << SLOT_BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share))) if len(labels) else -4.0
    w, v = np.zeros(len(chosen)), rng.normal(0, 0.01, (len(chosen), factors))
    gw, gv, gb = np.full(w.shape, 1e-6), np.full(v.shape, 1e-6), 1e-6
    rows = [r[r >= 0] for r in (place[t] for t in texts)]
    for _ in range(epochs if len(chosen) else 0):
        for i in rng.permutation(len(rows)):
            r = rows[i]
            own = v[r]
            total = own.sum(axis=0)
            margin = bias + w[r].sum() + 0.5 * (total**2 - (own**2).sum(axis=0)).sum()
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]
            gb += error**2
            bias -= rate * error / np.sqrt(gb)
            step = error + decay * w[r]
            gw[r] += step**2
            w[r] -= rate * step / np.sqrt(gw[r])
            step = error * (total - own) + decay * own
            gv[r] += step**2
            v[r] -= 0.2 * rate * step / np.sqrt(gv[r])
    return FactorizationMachine(place, float(bias), w.astype(np.float32), v.astype(np.float32))


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", **options) -> FactorizationMachine:
    """Fit on all rows of ``labelled``, which the caller bounds; null labels are left out."""
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("text"), (F.col(label_col) > 0).cast("int").alias("label")
    )
    schema = pa.schema([("label", pa.int32()), ("slots", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [term_slots(t).astype("<u4").tobytes() for t in byte_values(batch.column("text"))]
            yield record_batch(schema, [batch.column("label"), slots])

    table = rows.mapInArrow(run, "label int, slots binary").toArrow().sort_by([("slots", "ascending")])
    texts = [np.frombuffer(x, "<u4") for x in table["slots"].to_pylist()]
    return fit(texts, table["label"].to_numpy().astype(float), **options)


def bounded_sample(labels: DataFrame, id_col: str, label_col: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids, spread evenly over the labels by a hash of the id."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(id_col, label_col)
    return known.orderBy(F.xxhash64(F.col(id_col)), label_col).limit(max_rows)


def score(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` as the struct ``row``, with the ``score`` of the text.

    Null and empty texts have no terms and get the score of the bias alone. An empty table gives an empty
    result, and repeated rows are scored one by one.
    """
    packed = docs.select(F.struct("*").alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of slots

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(term_slots(t)) for t in packed_texts(batch, text_col)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), scores], names=["row", "score"])

    return packed.mapInArrow(run, row_and(packed, "score double"))
