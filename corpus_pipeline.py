"""Preparing a text corpus for training: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage takes all documents that the one before it kept, as a table read
back from Parquet, and returns a table with the columns of documents; the last
one adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendkpi.llm import bpe, decontaminate, quality, secret_scan, similarity
from lendkpi.llm.queries import word_vocabulary
from lendkpi.llm.tables import read_corpus
from lendkpi.session import scratch_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles, so that partly rewritten copies go too."""
    return similarity.keep_one_of_each(docs, percent=80, shingle=5)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.remove_benchmark(docs, read_corpus(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return secret_scan.mask_secrets(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return bpe.encode(docs, word_vocabulary())


STAGES = [
    ("quality rules", good_documents),
    ("similarity join", distinct_documents),
    ("benchmark decontamination", clean_of_benchmark),
    ("secret scan", without_secrets),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`, storing each stage's result before the next reads it."""
    out = scratch_dir(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
