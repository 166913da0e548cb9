"""Token totals for every context limit, from an exact histogram of encoded lengths.

Documents are counted per encoded length.  Sums over the lengths above and up
to a limit then answer how much text that limit keeps, without another look
at the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendkpi.session import checkpointed

#: Lengths per block: running sums are taken within blocks, and once over the blocks.
BLOCK = 4096


def length_histogram(encoded: DataFrame, ids: str = "token_ids") -> DataFrame:
    """Documents per encoded length: n_tokens, n_documents.  Null ids count as no tokens."""
    return encoded.groupBy(F.coalesce(F.size(ids), F.lit(0)).cast("bigint").alias("n_tokens")).agg(
        F.count("*").alias("n_documents")
    )


def context_totals(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, taken as a context limit.

    n_documents have that very length, n_longer are longer and total_longer
    holds all their tokens; truncated_total is what remains of all documents
    when each is cut at the limit, and share_whole the share of documents that
    stay whole, so that a quantile is the first limit whose share reaches it.
    An empty histogram gives no rows.
    """
    # Read twice below; stored, or all documents would be encoded twice.
    sizes = checkpointed(histogram).withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn(
        "tokens", F.col("n_tokens") * F.col("n_documents")
    )
    blocks = sizes.groupBy("block").agg(F.sum("n_documents").alias("d"), F.sum("tokens").alias("t"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("d").over(every).alias("documents"),
        F.sum("t").over(every).alias("total_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = sizes.join(blocks, "block").select(
        F.col("n_tokens").alias("context_limit"),
        "n_documents",
        (F.coalesce(F.sum("n_documents").over(longer), F.lit(0)) + F.col("d_above")).alias("n_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("t_above")).alias("total_longer"),
        "documents",
        "total_tokens",
    )
    kept = F.col("total_tokens") - F.col("total_longer") + F.col("context_limit") * F.col("n_longer")
    return summed.select(
        "context_limit",
        "n_documents",
        "n_longer",
        "total_longer",
        "total_tokens",
        kept.alias("truncated_total"),
        (1 - F.col("n_longer") / F.col("documents")).alias("share_whole"),
    )
