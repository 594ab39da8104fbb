"""The conversation trie against a plain version."""

import hashlib
import random

import pytest

from runledger.llm import prefix_trie
from runledger.llm.prefix_trie import prefix_trie as build_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows, extra=()):
    conversations = {c: [] for c in extra}
    for conv, turn, role, text in rows:
        if conv is not None:
            conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items()}
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    nodes = {}
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        is_parent = lambda n: any(m[:-1] == n for m in members if m)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == node)
        nodes[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(m[:-1] == node for m in members if m),
            sum(not is_parent(n) for n in subtree),
            saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return nodes


def found(df):
    rows = df.collect()
    out = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(out) == len(rows)
    return out


def invented_turns(seed, n_convs, n_texts, longest):
    """Invented chat turns, with many shared openings."""
    draw = random.Random(seed)
    texts = [f"words {'and more ' * i}" for i in range(n_texts)]
    rows = [(c * 7 % 101, t, "user" if t % 2 else "assistant", draw.choice(texts)) for c in range(n_convs) for t in range(draw.randint(1, longest))]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_the_plain_version(spark, seed):
    rows = invented_turns(seed, 40, 2, 6)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(build_trie(spark, df, spark.createDataFrame([(1000,), (3,), (None,)], "conv_id long"))) == plain_trie(rows, [1000, 3])


def test_conversation_over_several_partitions(spark):
    rows = [(c, t, "user", f"turn {t}" if t != 250 else f"turn of {c}") for c in (5, 8, 9) for t in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert prefix_trie._prefixes(spark, df).select("part").distinct().count() > 3
        assert found(build_trie(spark, df)) == plain_trie(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_turns(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, None, None),
        (1, 2, "user", long_text),
        (2, None, "", ""),
        (2, 2, "user", long_text),
        (2, 2, "user", long_text),  # a repeated row is a turn of its own
        (3, 1, "user", "a\x1cb c\x0bd"),
        (None, 1, "user", "of no conversation"),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS depth", "'y' AS `a.b`")
    assert found(build_trie(spark, df)) == plain_trie(rows)


def test_no_conversations(spark):
    assert build_trie(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_conversations_without_turns(spark):
    trie = build_trie(spark, spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert found(trie) == plain_trie([], [4, 2])
