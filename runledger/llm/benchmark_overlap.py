"""Find and remove passages of benchmark items in training documents.

All benchmark items go into one generalised suffix automaton over words. A document streams through it word
by word; the automaton knows at each word how long the longest passage is that ends there and also stands in
some item. Each item is covered by windows of ``window`` words (an item of fewer words is one window), and
the states where windows end carry the items they belong to.

Automata have a bounded size: a large benchmark is split into groups of items, and the documents pass
through one automaton after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.llm.texts import packed_texts, plain_words, record_batch, with_texts


class SuffixAutomaton:
    """Accepts every run of words that stands in one of the added items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.ends: list[tuple] = [()] * len(self.step)
        self._mark(items, window)

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the item's words up to ``word``, when ``last`` is the state up to the word before."""
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._new({}, self.length[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            to = self.step[last][word]
            self.link[new] = to if self.length[to] == self.length[last] + 1 else self._split(last, word, to)
        return new

    def _new(self, step: dict[bytes, int], length: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(0)
        return len(self.step) - 1

    def _split(self, last: int, word: bytes, state: int) -> int:
        """A state of its own for the shorter passages of ``state``."""
        short = self._new(dict(self.step[state]), self.length[last] + 1)
        self.link[short], self.link[state] = self.link[state], short
        while last >= 0 and self.step[last].get(word) == state:
            self.step[last][word] = short
            last = self.link[last]
        return short

    def follow(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(position, state, length)`` of the longest passage that ends at each word, where there is one."""
        state = length = 0
        step, link, longest = self.step, self.link, self.length
        for i, word in enumerate(words):
            to = step[state].get(word)
            while to is None and state:
                state = link[state]
                length = longest[state]
                to = step[state].get(word)
            if to is None:
                continue
            state = to
            length += 1
            yield i, state, length

    def _mark(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        """Give each state the windows that end in it: ``(window length, items)``, those of its suffixes too."""
        own: dict[int, dict[int, set[str]]] = {}
        for item, words in items:
            size = min(window, len(words))
            for _, state, length in self.follow(words):
                while self.length[self.link[state]] >= size > 0:
                    state = self.link[state]
                if length >= size > 0:
                    own.setdefault(state, {}).setdefault(size, set()).add(item)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            mine = tuple((size, frozenset(found)) for size, found in own.get(state, {}).items())
            self.ends[state] = self.ends[self.link[state]] + mine

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges covered by windows, end exclusive, and the items the windows belong to."""
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        for i, state, length in self.follow(words):
            if not self.ends[state]:
                continue
            fit = [(size, found) for size, found in self.ends[state] if size <= length]
            if not fit:
                continue
            start = i + 1 - max(size for size, _ in fit)
            for _, found in fit:
                items |= found
            while ranges and ranges[-1][1] >= start:
                start = min(start, ranges.pop()[0])
            ranges.append((start, i + 1))
        return ranges, items


def automata(
    benchmark: DataFrame, id_col: str, text_col: str, window: int, max_words: int = 2_000_000
) -> Iterator[SuffixAutomaton]:
    """One automaton for each group of items with at most ``max_words`` words (or a single longer item).

    The items stream to the driver; it holds one group at a time.
    """
    group: list[tuple[str, list[bytes]]] = []
    held = 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull())
    for item, text in rows.toLocalIterator():
        words = plain_words(text.encode())
        if group and held + len(words) > max_words:
            yield SuffixAutomaton(group, window)
            group, held = [], 0
        group.append((item or "", words))
        held += len(words)
    yield SuffixAutomaton(group, window)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """All rows of ``docs`` as the struct ``row``, with their overlap with the benchmark.

    ``n_words`` counts the document's words (runs of letters, digits and non-ASCII characters, A-Z
    lower-cased). ``ranges`` lists the word ranges covered by benchmark windows as start and exclusive end,
    one after the other, and ``items`` the ids of the items whose windows occur, sorted as strings.

    Null and empty texts have no words. Items without words never match, a null item id counts as the empty
    string, and items with the same id count once. Empty tables give no overlaps.
    """
    result = docs.select(
        F.struct("*").alias("row"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("ranges"),
        F.array().cast("array<string>").alias("items"),
    )
    types = result.schema
    for automaton in automata(benchmark, item_col, item_text_col, window):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)  # bounded by max_words

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([("n", pa.int64()), ("ranges", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
            for batch in batches:
                found = []
                known = zip(batch.column("ranges").to_pylist(), batch.column("items").to_pylist())
                for text, (ranges, items) in zip(packed_texts(batch, text_col), known):
                    words = plain_words(text)
                    more, hit = shared.value.hits(words)
                    found.append((len(words), _merged(ranges, more), sorted(hit.union(items))))
                new = record_batch(schema, zip(*found)) if found else record_batch(schema, ([], [], []))
                yield pa.RecordBatch.from_arrays([batch.column("row"), *new.columns], names=batch.schema.names)

        result = result.mapInArrow(run, types)
    return result


def _merged(flat: list[int], more: list[tuple[int, int]]) -> list[int]:
    """Union of word ranges; the first list is flat: start, end, start, end."""
    out: list[int] = []
    for start, end in sorted([*zip(flat[::2], flat[1::2]), *more]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def covered_words(ranges: str = "ranges"):
    """Number of words in a flat list of ranges."""
    return F.aggregate(
        F.transform(ranges, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x
    )


def remove_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    max_words: int = 9,
    max_coverage: float = 0.5,
    **options,
) -> DataFrame:
    """``docs`` without benchmark passages of over ``max_words`` words, and without documents made of them.

    Each passage is cut out from its first to its last character. A document goes as a whole if passages
    cover more than ``max_coverage`` of its words. Other documents come back unchanged, in all columns.
    """
    found = find_overlaps(docs, benchmark, text_col, window=max_words + 1, **options)
    kept = found.where(covered_words() <= max_coverage * F.col("n_words"))
    row_only = T.StructType([found.schema["row"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, ranges = batch.column("row"), batch.column("ranges").to_pylist()
            texts = [_cut(t, r) for t, r in zip(packed_texts(batch, text_col), ranges)]
            yield pa.RecordBatch.from_arrays([with_texts(row, text_col, texts)], names=["row"])

    return kept.select("row", "ranges").mapInArrow(run, row_only).select("row.*")


def _cut(raw: bytes | None, ranges: list[int]) -> str | None:
    """The text without the words in the given ranges and what stands between them."""
    if not ranges:
        return None if raw is None else raw.decode()
    word = np.frombuffer(raw, np.uint8)
    inside = (word >= 128) | ((word >= 48) & (word < 58)) | ((word | 32) >= 97) & ((word | 32) < 123)
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    starts, ends = edges[::2], edges[1::2]
    parts, last = [], 0
    for first, end in zip(ranges[::2], ranges[1::2]):
        parts.append(raw[last : starts[first]])
        last = ends[end - 1]
    return b"".join([*parts, raw[last:]]).decode()
