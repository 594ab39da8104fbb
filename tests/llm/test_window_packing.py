"""Packing: every token in its place, and the least cost."""

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from runledger.llm import jobs, window_packing
from runledger.llm.window_packing import best_cuts, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, "One. Two two. " * 40, "no end " * 400, "<|endoftext|> é 😀\x00", " " * 3000 + "x", "x" * 5000, "\n\n", "word. " * 60_000] + [f"Text {i}. It has {'many ' * i} words." for i in range(200)]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return tokenizer


def sequences_of(rows, window):
    """Checks that pieces fill their sequences without gaps; returns the length of each sequence."""
    lengths = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0) and r.length > 0
        lengths[r.sequence_id] = r.offset + r.length
    assert max(lengths.values()) <= window
    return list(lengths.values())


@pytest.mark.parametrize("window,block", [(64, 3000), (2048, 1 << 20)])
def test_pieces_hold_every_token_once(spark, tokenizer, window, block):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start int, `a.b` string").repartition(3)
    with open(FILE) as file:
        rows = pack_documents(docs, file.read(), window=window, block_tokens=block).collect()
    lengths = sequences_of(rows, window)
    whole = {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(whole.setdefault(r.id, [])) and r.length == len(ids)
        whole[r.id] += ids
    assert whole == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    assert all(r.doc_tokens == len(whole[r.id]) for r in rows)
    padding = sum(window - n for n in lengths if n & (n - 1))
    assert padding < 0.1 * sum(lengths)


def test_cuts_have_the_least_cost():
    draw = random.Random(3)
    for _ in range(200):
        places = np.cumsum([0, *(draw.randint(1, 7) for _ in range(9))])
        penalty = np.array([0, *(draw.choice([0, 2, 5]) for _ in range(8)), 0])

        def cost(cuts):
            sizes = [places[b] - places[a] for a, b in zip(cuts, cuts[1:])]
            if max(sizes) > 16:
                return 1 << 30
            return sum(penalty[list(cuts)]) + sum(min(16 - n, 3 if n & (n - 1) == 0 else 16) for n in sizes)

        best = min(cost((0, *inner, 9)) for n in range(9) for inner in combinations(range(1, 9), n))
        found = best_cuts(places, penalty, 16, 3)
        assert cost(tuple(np.searchsorted(places, found))) == best


def test_long_stream_in_blocks_costs_no_more_padding(spark):
    docs = spark.createDataFrame([(i, "Some words stand here. " * (i % 50)) for i in range(500)], "doc_id long, text string").coalesce(1)
    with open(FILE) as file:
        source = file.read()
    n = [len(sequences_of(pack_documents(docs, source, window=128, block_tokens=b).collect(), 128)) for b in (4000, 1 << 30)]
    assert abs(n[0] - n[1]) <= 0.02 * n[1]


def test_repeated_rows_missing_ids_and_checksums(spark, tmp_path, tokenizer):
    rows = [(1, "Twice."), (1, "Twice."), (None, "No id."), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.packed_pieces(spark, str(tmp_path)).collect()
    checksum = lambda t: zlib.crc32(np.array([*tokenizer.encode(t or "").ids, 1], "<u4").tobytes())
    whole = [(r.doc_id, r.ids_crc32) for r in found if r.length == r.doc_tokens]
    assert sorted(whole, key=repr) == sorted(((i, checksum(t)) for i, t in rows), key=repr)


def test_empty_table_and_wrong_window(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with open(FILE) as file:
        source = file.read()
    assert pack_documents(docs, source).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, source, window=1000)
    assert window_packing.Vocabulary(source).encode("a b") == Tokenizer.from_str(source).encode("a b").ids
