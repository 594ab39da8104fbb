"""Turn a table of raw documents into token ids for training.

Toxic documents go, one document of each near-duplicate group stays, benchmark passages are cut out, and
personal data is masked; what is left is encoded. Each stage is written as Parquet before the next one reads
it, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import benchmark_overlap, disclosure, jobs, piece_tokens, simhash_groups, toxicity
from runledger.llm.texts import written
from runledger.session import configure


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones finds less likely toxic than not."""
    configure(spark)
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    configure(spark)
    return simhash_groups.drop_near_duplicates(spark, docs, shingle_words=4, max_bits=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ten or more words of a benchmark item; mostly copied ones go."""
    configure(spark)
    return benchmark_overlap.remove_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with marks in place of personal data and of terms that give it away."""
    configure(spark)
    return disclosure.remove_personal_data(spark, docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ``ids`` of their text. The tokenizer's folder is named by ``TOKENIZER_DIR``."""
    configure(spark)
    model = piece_tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    others = [F.col(f"row.`{c}`") for c in docs.columns if c != "ids"]
    return piece_tokens.encode_texts(docs, model, forget=True).select(*others, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", mask_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the encoded documents."""
    configure(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
