"""Corpus jobs over a folder of Parquet tables, one function ``(spark, base_dir) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import (
    backoff_lm,
    benchmark_overlap,
    disclosure,
    filter_audit,
    host_reputation,
    license_templates,
    piece_tokens,
    repeated_spans,
    simhash_groups,
    toxicity,
    window_packing,
)
from runledger.llm import line_quality as line_quality_rules
from runledger.session import configure


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _hex(text) -> F.Column:
    return F.sha2(text, 256)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of each document: four-word shingles, at most four differing bits."""
    return simhash_groups.simhash_groups(spark, _table(spark, base_dir, "documents"), shingle_words=4, max_bits=4)


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, chosen by their id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> toxicity.FactorizationMachine:
    """Fit on at most ``max_rows`` labelled documents that are not held out."""
    sample = toxicity.bounded_sample(labels.where(~is_held_out()), "doc_id", "toxic", max_rows)
    return toxicity.train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether it was held out of the fit."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, _table(spark, base_dir, "labels"))
    return toxicity.score(docs, model).select(
        "row.doc_id", is_held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that stand in ten-word windows of benchmark items."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_overlaps(docs, _table(spark, base_dir, "benchmark"), window=10)
    n_hit = benchmark_overlap.covered_words()
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _hex(F.array_join("items", ",")).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def piece_token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = piece_tokens.read_model(os.path.join(folder, "piece_bpe_32k.model"))
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return piece_tokens.encode_texts(docs, model).select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _hex(F.array_join("ids", ",")).alias("ids_sha256"),
        _hex(F.col("decoded")).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in each document, with the terms that give it away."""
    docs, terms = disclosure.find_personal_data(spark, _table(spark, base_dir, "documents"))
    rank = disclosure.KINDS.index
    base = F.filter("spans", lambda s: s["rank"] < rank("term"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["rank"] == rank(kind))).cast("long")
    return disclosure.all_spans(docs, terms).select(
        F.col("id").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        _hex(disclosure.listed(base)).alias("base_sha256"),
        disclosure.listed(F.col("spans")).alias("spans"),
    )


def line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, symbols and repetition of each document, and whether it survives cleaning by lines."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return line_quality_rules.judge_documents(docs).drop("clean_text").select("row.doc_id", "*").drop("row")


URL_RULES = [
    host_reputation.Rule("allow", "org", "/"),
    host_reputation.Rule("block", "example.org", "/es/"),
    host_reputation.Rule("block", "example.org", "/en/1"),
    host_reputation.Rule("allow", "com", "/fr/"),
    host_reputation.Rule("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by a rule or by the reputation of its host."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url")
    return host_reputation.judge_urls(pages, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return license_templates.scan_licenses(docs).select("row.doc_id", "*").drop("row")


def repeated_span_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document, how many stand in repeated runs of 35 words, and a digest of the others."""
    cleaned = repeated_spans.remove_repeated_spans(spark, _table(spark, base_dir, "documents"), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", _hex(F.col("kept_text")).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How familiar each document reads to a word-pair model of all other documents."""
    return backoff_lm.score_documents(spark, _table(spark, base_dir, "documents"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five cleaning filters remove in every order: A to D judge the text alone, E drops later copies."""
    failures = filter_audit.text_failures(_table(spark, base_dir, "documents"))
    labels = _table(spark, base_dir, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(spark, filter_audit.count_failures(spark, failures, labels, copies_bit=4), "ABCDE")


def packed_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens, with a checksum of its ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    pieces = window_packing.pack_documents(_table(spark, base_dir, "documents"), vocabulary, window=2048, end_id=1)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
