"""Each corpus operator applied to its whole table, as a function of (spark, table folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkpi.llm import (
    bpe,
    decontaminate,
    lengths,
    near_vectors,
    ngram_scores,
    periodic,
    personal_data,
    quality,
    repeats,
    resample,
    secret_scan,
    similarity,
    warc,
)
from lendkpi.llm.tables import read_corpus
from lendkpi.session import scratch_dir


def word_vocabulary() -> str:
    """Path of the lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count, and digests of the token ids and of the decoded text, of every document."""
    documents = read_corpus(spark, base, "documents").select("doc_id", "text")
    return bpe.round_trip(documents, word_vocabulary()).select(
        "doc_id",
        F.size("encoded.token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("encoded.token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("encoded.decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, base: str) -> DataFrame:
    """Credentials found in every document: counts per kind, and all spans."""
    spans = F.col("secrets")
    fixed = F.filter(spans, lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
    found = secret_scan.find_secrets(read_corpus(spark, base, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.spans_text(fixed), 256).alias("base_sha256"),
        secret_scan.spans_text(spans).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    documents = read_corpus(spark, base, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge_quality(documents).select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "quality.base_failed",
        "quality.kept",
    )


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document lie in passages of which benchmark items."""
    documents = read_corpus(spark, base, "documents").select("doc_id", "text")
    hits = F.col("benchmark_hits")
    return decontaminate.find_benchmark(documents, read_corpus(spark, base, "benchmark")).select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        (hits["n_hit"] > 0).alias("contaminated"),
        hits["spans"].alias("spans"),
    )


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return similarity.group_similar(read_corpus(spark, base, "documents"))


def language_scores(spark: SparkSession, base: str) -> DataFrame:
    """How well the rest of the corpus predicts the words of every document."""
    return ngram_scores.score_documents(read_corpus(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that earlier ones hold, and where those were."""
    documents = read_corpus(spark, base, "documents").select("doc_id", "text")
    words = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, p: n + p["words"])
    return repeats.remove_repeats(documents).select("doc_id", words.alias("n_removed_words"), "removed", "text")


def context_limits(spark: SparkSession, base: str) -> DataFrame:
    """Token totals of the corpus under every context limit."""
    encoded = bpe.encode(read_corpus(spark, base, "documents").select("text"), word_vocabulary())
    return lengths.context_totals(lengths.length_histogram(encoded))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as its web archive's index knows it, after archives and index are written and read back."""
    folder = scratch_dir(spark, "archives")
    warc.write_archives(read_corpus(spark, base, "pages"), f"{folder}/records")
    warc.write_index(warc.captures(warc.read_archives(spark, f"{folder}/records")), f"{folder}/index")
    return warc.read_index(spark, f"{folder}/index").select(
        "page_id",
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )


def personal_data_findings(spark: SparkSession, base: str) -> DataFrame:
    """Personal data found in every document: counts per kind, and all spans."""
    spans = F.col("personal")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
    fixed = F.filter(spans, lambda s: s["kind"].isin(*personal_data.KINDS))
    found = personal_data.find_personal_data(read_corpus(spark, base, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(secret_scan.spans_text(fixed), 256).alias("base_sha256"),
        secret_scan.spans_text(spans).alias("spans"),
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the most repetitive one, and digests of all runs and of the collapsed text."""

    def more_repetitive(a, b):
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        order = lambda x, y: F.when(x < y, -1).when(x > y, 1)
        return F.coalesce(order(right, left), order(a["start"], b["start"]), order(a["period"], b["period"]), F.lit(0))

    top = F.get(F.array_sort("runs", more_repetitive), F.lit(0))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return periodic.collapse_runs(documents).withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and which tenth of the documents is drawn."""
    documents = read_corpus(spark, base, "documents").select("doc_id", "text")
    return resample.rank_by_resemblance(documents, read_corpus(spark, base, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The group of nearly equal vectors that every embedding belongs to."""
    return near_vectors.group_near_vectors(read_corpus(spark, base, "embeddings"))
