"""Pack documents into token sequences of a fixed length, cutting where it hurts least.

The tokens of all documents of a task form one stream, in order. Windows are cut from it at document ends,
sentence ends or, where a sentence is very long, inside it. The best cuts are those with the least padding
plus penalties for cut documents. With ``cost`` as the least cost of everything up to a place,

    cost[i] = penalty[i] + padding(i - j) + cost[j]     for the best j at most one window before i,

and as padding falls by one for each token, the best ``j`` has the smallest ``cost[j] + j``. A queue of
candidates with rising values gives it in constant time for each place. Windows as long as a power of two need
no padding, which the ends of streams use.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from runledger.llm.texts import byte_values

#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder fails on very long runs of white space; the tokenizer itself encodes texts with such runs.
_LONG_RUN = re.compile(r"\s{2000}")


@dataclass(frozen=True)
class PackingCosts:
    """Penalties in tokens of padding: for a cut at the end of a sentence, for one inside it, for a short window."""

    sentence_cut: int = 16
    inner_cut: int = 64
    short_window: int = 64


class Vocabulary:
    """A byte-level BPE vocabulary, given as the text of its ``tokenizers`` file."""

    def __init__(self, source: str):
        model = json.loads(source)["model"]
        # Bytes without a visible character of their own stand as the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = plain + [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b if i < len(plain) else 256 + i - len(plain)): b for i, b in enumerate(shown)}
        pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in model["vocab"].items() if byte_of.keys() >= set(piece)}
        merged = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ranks = [model["vocab"][a + b] for a, b in merged]
        if ranks != sorted(ranks):
            raise ValueError("only vocabularies whose ids follow the order of merges are supported")
        known = {bytes([b]) for b in range(256)} | {pieces[i] for i in ranks}
        self.slow = Tokenizer.from_str(source)
        self.slow.encode_special_tokens = True
        self.fast = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks={p: i for i, p in pieces.items() if p in known}, special_tokens={})
        size = max(model["vocab"].values()) + 2
        self.ends_sentence, self.starts_apart = np.zeros(size, bool), np.zeros(size, bool)
        for i, piece in pieces.items():
            self.ends_sentence[i] = re.search(rb"([.!?][\"')\]]*|\n|\xe3\x80\x82)$", piece) is not None
            self.starts_apart[i] = piece[:1].isspace()

    def encode(self, text: str) -> list[int]:
        """The ids of a text. Names of special tokens in it are ordinary text."""
        if _LONG_RUN.search(text):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, vocabulary: Vocabulary, window: int, costs: PackingCosts) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of tokens may be cut, with the penalties; its start and end are always among the places."""
    sentence = np.flatnonzero(vocabulary.ends_sentence[ids[:-1]] & vocabulary.starts_apart[ids[1:]]) + 1
    places = np.unique(np.r_[0, sentence, doc_ends, len(ids)])
    step = max(window // 8, 1)
    gaps = np.diff(places)
    inner = [np.arange(places[i] + step, places[i + 1], step) for i in np.flatnonzero(gaps > step)]
    places = np.unique(np.concatenate([places, *inner]))
    penalty = np.full(len(places), costs.inner_cut)
    penalty[np.searchsorted(places, sentence)] = costs.sentence_cut
    penalty[np.searchsorted(places, np.r_[0, doc_ends, len(ids)])] = 0
    return places, penalty


def best_cuts(places: np.ndarray, penalty: np.ndarray, window: int, short_window: int) -> list[int]:
    """The places that cut a stream at the least cost, from the first to the last.

    A window costs its padding and the penalty at its end. One as long as a smaller power of two has no
    padding and costs ``short_window``. Neighbouring places are at most ``window`` apart.
    """
    exact: dict[int, list[int]] = {}
    for size in (1 << k for k in range((window - 1).bit_length())):
        before = np.minimum(np.searchsorted(places, places - size), len(places) - 1)
        for i in np.flatnonzero(places[before] == places - size).tolist():
            exact.setdefault(i, []).append(int(before[i]))
    at, extra = places.tolist(), penalty.tolist()
    cost, back = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque()  # rising cost[j] + j
    for i in range(1, len(at)):
        value = cost[i - 1] + at[i - 1]
        while queue and queue[-1][0] > value:
            queue.pop()
        queue.append((value, i - 1))
        while at[i] - at[queue[0][1]] > window:
            queue.popleft()
        best, j = queue[0][0] + window - at[i], queue[0][1]
        for k in exact.get(i, ()):
            if cost[k] + short_window < best:
                best, j = cost[k] + short_window, k
        cost[i], back[i] = best + extra[i], j
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [at[i] for i in reversed(cuts)]


class _Stream:
    """The documents of a task that are not packed yet."""

    def __init__(self, vocabulary: Vocabulary, window: int, costs: PackingCosts, id_type: pa.DataType):
        self.vocabulary, self.window, self.costs, self.id_type = vocabulary, window, costs, id_type
        self.parts: list[np.ndarray] = []
        self.size = self.n_sequences = 0
        self.docs: list[tuple[object, int, int]] = []  # id, start in the stream (below 0 if partly packed), tokens
        self.first_sequence = TaskContext.get().partitionId() << 33

    def add(self, doc_id: object, ids: list[int]) -> None:
        self.docs.append((doc_id, self.size, len(ids)))
        self.parts.append(np.array(ids, "<u4"))
        self.size += len(ids)

    def pack(self, keep: int) -> pa.RecordBatch:
        """Cut sequences from the stream; those that end in its last ``keep`` tokens stay, as later text may change them."""
        ids = np.concatenate(self.parts)
        doc_starts = np.array([start for _, start, _ in self.docs])
        doc_ends = np.r_[doc_starts[1:], self.size]
        cuts = np.array(best_cuts(*cut_places(ids, doc_ends, self.vocabulary, self.window, self.costs), self.window, self.costs.short_window))
        cuts = cuts[: max(np.searchsorted(cuts, self.size - keep, "right"), 2)]
        end = cuts[-1]
        starts = np.union1d(cuts, doc_starts[doc_starts > 0])
        starts = starts[starts < end]
        ends = np.r_[starts[1:], end]
        doc, sequence = np.searchsorted(doc_starts, starts, "right") - 1, np.searchsorted(cuts, starts, "right") - 1
        doc_ids = pa.array([d for d, _, _ in self.docs], self.id_type).take(pa.array(doc))
        tokens = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(np.r_[starts, end].astype("<i4") * 4), pa.py_buffer(ids[:end].tobytes())]
        )
        columns = [starts - doc_starts[doc], ends - starts, np.array([n for _, _, n in self.docs])[doc], self.first_sequence + self.n_sequences + sequence, starts - cuts[sequence]]
        self.n_sequences += len(cuts) - 1
        left = int(np.searchsorted(doc_ends, end, "right"))
        self.docs = [(d, start - int(end), n) for d, start, n in self.docs[left:]]
        self.parts, self.size = [ids[end:]], self.size - int(end)
        return pa.RecordBatch.from_arrays([doc_ids, tokens, *(pa.array(c, pa.int64()) for c in columns)], names=["id", "ids", "start", "length", "doc_tokens", "sequence_id", "offset"])


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    window: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    costs: PackingCosts = PackingCosts(),
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """One row for each piece of a document: ``(id, ids, start, length, doc_tokens, sequence_id, offset)``.

    ``vocabulary`` is the text of a byte-level BPE file of ``tokenizers``. A document's tokens are the ids of
    its text and ``end_id``. The piece has ``length`` of them from ``start`` on, as little-endian 32-bit
    numbers in ``ids``; it stands at ``offset`` of its sequence, and pieces fill a sequence without gaps.
    Sequences have at most ``window`` tokens (a power of two up to 2**16) and are to be padded to it unless
    their length is a power of two. They do not reach over partitions of ``docs``.

    Cuts are the best within blocks of about ``block_tokens`` tokens, so tasks hold one block, or one document
    if that is longer. Null and empty texts have ``end_id`` alone. Repeated rows, and rows without an id, are
    packed one by one. An empty table gives an empty result.
    """
    if window & (window - 1) or not 8 <= window <= 1 << 16:
        raise ValueError("window must be a power of two from 8 to 65536")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, stream = None, None
        for batch in batches:
            words = words or Vocabulary(vocabulary)
            stream = stream or _Stream(words, window, costs, batch.schema.field("id").type)
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for doc_id, text in zip(part.column("id").to_pylist(), byte_values(part.column("text"))):
                    stream.add(doc_id, [*words.encode((text or b"").decode()), end_id])
                    if stream.size >= block_tokens:
                        yield stream.pack(keep=16 * window)
        if stream and stream.size:
            yield stream.pack(keep=0)

    numbers = [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    return rows.mapInArrow(run, T.StructType([rows.schema["id"], T.StructField("ids", T.BinaryType()), *numbers]))
