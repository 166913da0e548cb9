"""Reading corpus tables: one Parquet file or folder per table under a base folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkpi.session import checkpointed, scratch_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Corpus table `name` under `base`."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Have the session hand Python about `most` bytes at once, unless it has a limit of its own.

    Spark counts rows first, and ten thousand long texts take far more memory than short ones.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(most))


def free_name(df: DataFrame, stem: str) -> str:
    """`stem`, lengthened until no column of df has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def small_side(df: DataFrame, most: int = 200_000) -> DataFrame:
    """df stored once, and marked for broadcast if it has at most `most` rows; a larger one joins by shuffle."""
    df = checkpointed(df)
    return F.broadcast(df) if df.count() <= most else df


def sized(df: DataFrame) -> DataFrame:
    """df written to a new shared folder and read back, so that Spark knows its size in bytes when it plans a join."""
    path = scratch_dir(df.sparkSession, "side")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


@contextmanager
def stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """df written to a new shared folder and read back; the folder goes when the block ends."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path, compression="zstd")
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
