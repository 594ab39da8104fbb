"""Each text operator against a plain version, on small made-up texts that include odd ones."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from itertools import combinations

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from runledger.llm import (
    backoff_lm,
    benchmark_overlap,
    disclosure,
    host_reputation,
    license_templates,
    line_quality,
    piece_tokens,
    repeated_spans,
    simhash_groups,
    toxicity,
)
from runledger.llm.components import connected_components

# Made-up texts: a long passage that two documents share, an exact copy, a near copy, and empty ones.
PASSAGE = " ".join(f"shared{i}" for i in range(60))
OWN = [" ".join(f"w{d}x{i}" for i in range(80)) for d in range(4)]
TEXTS = [
    OWN[0] + " " + PASSAGE,
    PASSAGE + "\n" + OWN[1],
    OWN[2],
    OWN[2],
    OWN[2].replace("w2x79", "changed"),
    "round and " * 50,
    "",
    None,
    "one",
    " \t\n ",
    "é 😀 \x00 İ " + OWN[3],
]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use themselves."""
    rows = [(i, t, None if i % 2 else "x", i, "r") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words long, id string").repartition(3)


@pytest.fixture(scope="module")
def repeated(docs):
    """The same with repeated rows and rows without an id."""
    return docs.unionAll(docs.where("doc_id = 0")).unionAll(docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long")))


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def words(text):
    return (text or "").encode().split()


def plain_fingerprint(text, size=4):
    found = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [b" ".join(found[i : i + size]) for i in range(max(len(found) - size + 1, min(len(found), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, docs, repeated):
    prints = {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    found = by_id(simhash_groups.simhash_groups(spark, docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert simhash_groups.simhash_groups(spark, repeated).count() == len(TEXTS) + 2
    kept = simhash_groups.drop_near_duplicates(spark, repeated)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_links_join_dense_and_split_cells(spark):
    """A dense group of fingerprints, in cells larger than a block, stays connected."""
    dense = [(1 << a) | (1 << b) for a, b in combinations(range(24), 2)]
    far = [0x0F0F0F0F00000000, 0x7FFF000000000000]
    prints = spark.createDataFrame([(p,) for p in dense + far], "fingerprint long")
    for rows in (50, 1_000_000):
        links = simhash_groups.near_links(prints, 4, 6, block_rows=rows)
        found = connected_components(spark, links).groupBy("component").count().collect()
        assert [r["count"] for r in found] == [len(dense)]


def test_components_of_a_long_path(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.unionAll(spark.createDataFrame([(900, 800), (800, 900), (7, 7)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(spark, links).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 800: 800, 900: 800}


def test_repeated_spans(spark, docs, repeated):
    def plain(texts, window=35):
        runs = Counter(tuple(w[k : k + window]) for w in map(words, texts) for k in range(len(w) - window + 1))
        out = []
        for w in map(words, texts):
            gone = {p for k in range(len(w) - window + 1) if runs[tuple(w[k : k + window])] > 1 for p in range(k, k + window)}
            out.append((len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode()))
        return out

    got = by_id(repeated_spans.remove_repeated_spans(spark, docs))
    assert [tuple(got[i][1:]) for i in range(len(TEXTS))] == plain(TEXTS)
    got = repeated_spans.remove_repeated_spans(spark, repeated).select("n_words", "n_removed", "kept_text")
    assert sorted(map(tuple, got.collect())) == sorted(plain([*TEXTS, TEXTS[0], TEXTS[1]]))


def test_benchmark_overlap(spark, docs):
    items = [(1, PASSAGE), (2, "one"), (3, None), (4, ""), (5, " ".join(PASSAGE.split()[20:40])), (5, "ROUND and round")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = (text or "").lower().split()
        for k in range(max(len(w) - 9, min(len(w), 1))):
            windows.setdefault(tuple(w[k : k + min(10, len(w))]), set()).add(str(item))
    got = by_id(benchmark_overlap.find_overlaps(docs, bench).select("row.doc_id", "items", benchmark_overlap.covered_words().alias("n")))
    for i, text in enumerate(TEXTS):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hits, found = set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hits.update(range(k, k + size))
                    found |= windows[tuple(w[k : k + size])]
        assert (got[i]["n"], got[i]["items"]) == (len(hits), sorted(found))
    groups = list(benchmark_overlap.automata(bench, "item_id", "text", 10, max_words=30))
    assert len(groups) > 1
    clean = by_id(benchmark_overlap.remove_overlaps(docs, bench.where("item_id = 1")))
    assert clean[0].text == OWN[0] + " " and clean[1].text == "\n" + OWN[1] and clean[2].text == OWN[2]
    assert clean[7].text is None and clean[0].score == "x"


def test_piece_tokens(docs):
    model = piece_tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = ["  a", "a  b ", "<s>", "<0x0A>", "▁▁a ▁b", "日本語 梦梦", " " * 40 + "x" + " " * 20, "a" * 5000, "x.y,z!?\n\n1234"]
    encoder = piece_tokens.PieceEncoder(model)
    assert [encoder.encode(t) for t in odd] == plain.encode(odd)
    got = by_id(piece_tokens.encode_texts(docs, model).select("row.doc_id", "ids", "decoded"))
    assert all(got[i].ids == plain.encode(t or "") and got[i].decoded == plain.decode(got[i].ids) for i, t in enumerate(TEXTS))


def test_personal_data(spark):
    # Made-up addresses and numbers.
    mail = "Call Jane Roe jane@ex.org"
    texts = [
        "x a@b.c.d_e@f.gh 10.0.0.1 10.0.0.256, 4111 1111-1111 1111 +1 (202) 555-0100.",
        "4111 1111 1111 1112, 1.2.3.4.5.6.7.8 a@b +12",
        "7" * 3000,
        "a@" * 2000 + "b.c",
        *[f"{mail} about matter {'abcdefgh'[i] * 5}" for i in range(5)],
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found, terms = disclosure.find_personal_data(spark, docs)
    listed = by_id(disclosure.all_spans(found, terms).select("id", disclosure.listed(F.col("spans")).alias("s")), "id")
    assert listed[0].s == "email:2:9,email:9:16,ip:17:25,card:38:57,phone:58:75"
    assert listed[1].s == "ip:21:28,ip:29:36" and listed[2].s == "" and listed[9].s == listed[10].s == ""
    assert listed[3].s == f"email:{2 * 1999}:{2 * 2000 + 3}"
    assert "term:5:9" in listed[4].s and "email:14:25" in listed[4].s
    clean = by_id(disclosure.remove_personal_data(spark, docs))
    assert clean[4].text.startswith("<TERM> <TERM> <TERM> <EMAIL>") and clean[9].text is None and clean[2].text == texts[2]


def test_telling_terms_go_from_the_whole_text(spark):
    """Made-up people: a name in the greeting, its address far below in the signature, in two letters only."""
    filler = "the weather was fine and we went out to see the town " * 3
    letters = [f"Dear Zebulon, {filler} number {n}. Zebulon q.17@ex.org" for n in ("one", "two")]
    others = [f"Dear all, {filler} number {n} {'abcdefghij'[n % 10] * 4}" for n in range(60)]
    once = f"Hello Quorlina {filler} r.18@ex.org"
    docs = spark.createDataFrame(list(enumerate([*letters, once, *others])), "doc_id long, text string")
    clean = by_id(disclosure.remove_personal_data(spark, docs))
    assert clean[0].text == f"Dear <TERM>, {filler} number one. <TERM> <EMAIL>"
    assert clean[2].text == once.replace("r.18@ex.org", "<EMAIL>") and clean[5].text == others[2]


def test_copies_do_not_hide_telling_terms(spark):
    """Made-up letters that name one person; one of them was sent 200 times."""
    letters = [f"Ask Zebulon {w} q.17@ex.org" for w in ("today", "tomorrow", "later")]
    others = [f"Ask anyone today or tomorrow or later {'abcdefghij'[n % 10] * (n + 3)}" for n in range(60)]
    docs = spark.createDataFrame(list(enumerate([*letters, *others, *letters[:1] * 200])), "doc_id long, text string")
    clean = by_id(disclosure.remove_personal_data(spark, docs))
    assert [clean[i].text for i in (0, 1, 100)] == ["Ask <TERM> today <EMAIL>", "Ask <TERM> tomorrow <EMAIL>", "Ask <TERM> today <EMAIL>"]


def test_line_quality(docs):
    got = by_id(line_quality.judge_documents(docs).select("row.doc_id", "*"))
    assert [got[i].n_words for i in range(len(TEXTS))] == [len(words(t)) for t in TEXTS]
    assert got[5].n_repeat_words == 100 and got[5].base_failed and not got[7].kept and got[7].clean_text is None
    assert got[0].kept and got[0].n_repeat_words == 0 and got[0].word_chars == sum(map(len, words(TEXTS[0])))


def test_failing_lines_go_before_documents(spark):
    prose = "The quick brown fox jumps over the lazy dog and then it rests for a while, as it has every day. Then comes the night, "
    prose += "and all the animals of the forest go to sleep until a new morning wakes them up again."
    noise = ["Home | News | Sport | Contact", "BUY!! NOW!! CHEAP!! TODAY!!", "a### b$$$ c%%% d&&&", "Menu", "We use cookies. Read more."]
    rows = [(0, "\n".join([prose, *noise])), (1, "\n".join([prose] + noise * 6))]
    got = by_id(line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "*"))
    assert got[0].clean_text == prose and got[0].kept and not got[1].kept


def test_license_templates(spark, docs):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "Copyright (c) 2024 Some One. All rights reserved.",
        "cc by cc by",
        "general public of license",
        None,
    ]
    got = by_id(license_templates.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("row.doc_id", "*"))
    assert [got[i].labels for i in range(5)] == ["apache-2.0", "reserved", "cc-by", "", ""]
    assert [got[i].n_base for i in range(5)] == [0, 1, 2, 0, 0] and (got[2].first_word, got[2].last_word) == (0, 2)
    assert got[0].score > 0.7 and got[4].score == 0 and got[4].first_word is None
    assert license_templates.scan_licenses(docs).count() == len(TEXTS)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""


def test_licenses_need_their_whole_text(spark):
    """Changed wording, made up here, leaves only the label of the opening."""
    names = BSD[BSD.index("3. Neither") : BSD.index("THIS SOFTWARE")]
    advertising = """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement: This product includes software
   developed by the University of California, Berkeley and its contributors.
"""
    cases = [
        (MIT, "mit,mit-opening"),
        (MIT.replace("without restriction", "for non-commercial use only"), "mit-opening"),
        (MIT[:200], "mit-opening"),
        (BSD, "bsd-3-clause,bsd-opening"),
        (BSD.replace(names, ""), "bsd-2-clause,bsd-opening"),
        (BSD.replace(names, advertising + names.replace("3.", "4.")), "bsd-4-clause,bsd-opening"),
        (BSD.replace(names, "3. Commercial use is not permitted.\n"), "bsd-opening"),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = by_id(license_templates.scan_licenses(docs).select("row.doc_id", "labels"))
    assert [got[i].labels for i in range(len(cases))] == [labels for _, labels in cases]


def test_licence_versions_and_variants_are_told_apart(spark):
    cases = {
        "Licensed under the Apache License, Version 1.1": "apache-1.1",
        "Licensed under the Apache License, Version 2.0": "apache-2.0",
        "Licensed under the Apache License.": "apache",
        "Creative Commons Attribution 4.0 International License": "cc-by",
        "Creative Commons Attribution License": "cc-by",
        "Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License": "cc-by-nc-sa",
        "GNU Lesser General Public License": "gpl,lgpl",
        "This file is not under the MIT license": "",
        "This file is under the terms of the MIT license": "mit",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string").withColumn("a.b c", F.lit(1))
    got = by_id(license_templates.scan_licenses(docs).select("row.doc_id", "labels"))
    assert [got[i].labels for i in range(len(cases))] == list(cases.values())


def test_host_reputation(spark):
    rule = host_reputation.Rule
    rules = [rule("allow", "org", "/"), rule("block", "bad.org", "/x"), rule("block", "spam.com", "/ads/"), rule("allow", "good.com", "/")]
    urls = [f"http://www.spam.com/ads/{i}" for i in range(60)] + [f"https://good.com/{i}" for i in range(60)]
    urls += ["http://www.spam.com/other", "http://A.Bad.ORG/x?y", "http://notbad.org/x", "http://bad.org", None, "no url", "http://new.net/a#b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = by_id(host_reputation.judge_urls(pages, rules).select("row.page_id", "*"), "page_id")
    tail = [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(120, len(urls))]
    assert tail == [
        ("www.spam.com", "/other", None, "block"),
        ("a.bad.org", "/x", "bad.org/x", "block"),
        ("notbad.org", "/x", "org/", "allow"),
        ("bad.org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("new.net", "/a", None, "allow"),
    ]


def test_new_hosts_have_the_reputation_of_their_domain(spark):
    rules = [host_reputation.Rule("block", "spam.com", "/ads/"), host_reputation.Rule("allow", "good.com", "/a/")]
    urls = [f"http://h{i % 9}.{name}/{i}" for i in range(900) for name in ("spam.com/ads", "good.com/a")]
    new = ["http://new.spam.com/x", "http://new.good.com/x", "http://other.com/x", "http://other.net/x", "no url"]
    pages = spark.createDataFrame(list(enumerate(new + urls)), "page_id long, url string")
    got = by_id(host_reputation.judge_urls(pages, rules).select("row.page_id", "*"), "page_id")
    assert [got[i].verdict for i in range(len(new))] == ["block", "allow", "allow", "allow", "allow"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(new + urls) if "good" not in u], "page_id long, url string")
    got = by_id(host_reputation.judge_urls(pages, rules).select("row.page_id", "*"), "page_id")
    assert [got[i].verdict for i in (0, 2, 3, 4)] == ["block", "block", "block", "allow"]


def test_language_model(spark, docs):
    texts = ["the cat sat", "the cat ran", "the dog ran", "", None]
    got = by_id(backoff_lm.score_documents(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert got[1].perplexity < 9 and got[0].n_words == 3 and got[3].perplexity is None and got[4].log_score == 0
    assert backoff_lm.score_documents(spark, docs).count() == len(TEXTS)


def plain_scores(texts):
    split = [words((t or "").lower()) for t in texts]
    single = Counter(w for t in split for w in t)
    pairs = [Counter(zip([None, *t], t)) for t in split]
    everywhere, n_texts = sum(pairs, Counter()), sum(map(bool, split))
    scores = []
    for own in pairs:
        score = 0.0
        for (a, b), n in own.items():
            others = everywhere[a, b] - n
            score += n * math.log(others / (single[a] if a else n_texts) if others else 0.4 * single[b] / single.total())
        scores.append(score)
    return scores


def test_language_model_knows_every_word(spark):
    """Made-up nonsense words stay strange, and rare words keep their own counts."""
    texts = [*(t for t in TEXTS if t != TEXTS[-1]), "the cat sat", "the cat ran and the cat sat", "zork blif", "zork blif quam", "vrix plom dask"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for held in (3, 200_000):
        got = by_id(backoff_lm.score_documents(spark, docs, held_words=held))
        assert [got[i].log_score for i in range(len(texts))] == pytest.approx(plain_scores(texts))
        assert got[len(texts) - 1].perplexity > 500


def test_pairs_of_words_that_occur_once_need_no_look_up(spark, monkeypatch):
    made, pairs = [], backoff_lm._pairs
    monkeypatch.setattr(backoff_lm, "_pairs", lambda *given: made.append(pairs(*given)) or made[-1])
    texts = [*(f"only{i} here{i} stands{i}" for i in range(20)), "twice there", "twice there"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(backoff_lm.score_documents(spark, docs, held_words=0))
    assert [got[i].log_score for i in range(len(texts))] == pytest.approx(plain_scores(texts))
    assert made[-1].count() == 20 + 4  # a sum for each text of such words, and the pairs of the two others


def test_toxicity_learns_pairs(spark):
    """Made-up words: either alone is harmless, both together are not."""
    rows = []
    for i in range(900):
        a, b = i % 3 != 0, i % 3 != 1
        rows.append((i, f"{'grum ' if a else ''}filler{i} {'blen' if b else ''}", int(a and b)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.where("doc_id < 700"), epochs=30, least_z=1.0)
    got = by_id(toxicity.score(labelled.where("doc_id >= 700"), model).select("row.doc_id", "row.toxic", "score"))
    assert all((r.score >= 0.5) == bool(r.toxic) for r in got.values())


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert simhash_groups.simhash_groups(spark, none).count() == 0
    assert repeated_spans.remove_repeated_spans(spark, none).count() == 0
    assert backoff_lm.score_documents(spark, none).count() == 0
    assert disclosure.remove_personal_data(spark, none).count() == 0
    assert line_quality.judge_documents(none).count() == 0
    model = toxicity.train(none.withColumn("toxic", F.lit(1)))
    assert toxicity.score(none, model).count() == 0
    bench = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap.find_overlaps(docs, bench).where("size(items) > 0").count() == 0
