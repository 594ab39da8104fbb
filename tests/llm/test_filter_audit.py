"""The filter audit against running the filters in every order."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from runledger.llm import filter_audit, jobs

RULES = {
    "A": lambda t, _: len(t.encode().split()) < 200,
    "B": lambda t, _: 100 * len(set(t.encode().split())) < 50 * len(t.encode().split()),
    "C": lambda t, _: 100 * sum("A" <= c <= "Z" for c in t) > 3 * len(t),
    "D": lambda t, _: any(c in "#$%&*|" for c in t),
    "E": lambda t, earlier: t in earlier,
}


def plain_audit(docs, labels):
    parts = {}
    for doc_id, text, lang in docs:
        earlier = {t or "" for i, t, _ in docs if i < doc_id}
        parts.setdefault(lang or "", []).append((doc_id, {f for f, fails in RULES.items() if fails(text or "", earlier)}))
    out = {}
    for part, members in parts.items():
        removed_by = dict.fromkeys(RULES, 0)
        for order in map("".join, permutations(RULES)):
            left = members
            for step, f in enumerate(order, 1):
                lost = [i for i, failed in left if f in failed]
                left = [m for m in left if f not in m[1]]
                removed_by[f] += len(lost)
                failing = sum(f in failed for _, failed in members)
                alone = sum(failed == {f} for _, failed in members)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i in lost) for k in (0, 1))
                out[part, order, step] = [len(left), len(lost), failing - len(lost), alone, good, toxic]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(5)
    long_text = " ".join(f"w{i}" for i in range(200))
    texts = ["", None, "\x1c \x0b", "É" * 97 + "ABC", "É" * 96 + "ABCD", long_text, long_text + " #", "a " * 300, long_text[:-5] + " x", "w " * 200_000]
    return [(i, draw.choice(texts), draw.choice(["en", "", None, "de"])) for i in draw.sample(range(1000), 80)]


def test_audit_equals_running_every_order(spark, docs, tmp_path):
    draw = random.Random(6)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i, _, _ in docs[::2]]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("mask", F.lit("x")).withColumn("a.b", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = jobs.filter_interactions(spark, str(tmp_path)).collect()
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in rows}
    assert len(rows) == len(found) == 3 * 120 * 5
    assert found == plain_audit(docs, {i: (q, t) for i, q, t in labels})


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(2, "a", "en"), (1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (None, "b", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, True, None), (1, False, True)], "id long, good boolean, toxic boolean")
    counts = filter_audit.count_failures(spark, filter_audit.text_failures(docs), labels, copies_bit=4)
    assert sorted(map(tuple, counts.collect())) == [("en", 1, 4, 2, 2), ("en", 17, 1, 0, 0)]


def test_empty_table(spark):
    counts = spark.createDataFrame([], "part string, mask int, documents long, good long, toxic long")
    assert filter_audit.audit_filters(spark, counts, "AB").count() == 0


def test_intervals_cover_each_order_once():
    for n in (1, 3, 5):
        for mask in range(1, 1 << n):
            removed = {}
            for m, step, first, end in filter_audit.removal_intervals(n):
                if m == mask:
                    removed.update(dict.fromkeys(range(first, end), step))
            want = [next(s for s, f in enumerate(order, 1) if mask >> f & 1) for order in permutations(range(n))]
            assert [removed[r] for r in range(len(want))] == want
