"""Every version of each loan with the time it was valid.

The stored table holds all deliveries, because one that arrives late can split
a version that seemed unbroken; versions are told apart on reading.  Batches are
only added, so they may come in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkpi import schemas
from lendkpi.operators.versions import LOAN_KEY, distinct_rows
from lendkpi.plans.jobs import read_partitioned, write_partitioned


def add_deliveries(path: str, batch: DataFrame) -> None:
    """Take a batch of loan deliveries into the history at `path`."""
    write_partitioned(distinct_rows(batch.select(*schemas.LOAN_PORTFOLIO.fieldNames())), path, mode="append")


def loan_versions(deliveries: DataFrame) -> DataFrame:
    """One row per run of equal deliveries of a loan and month, with valid_from, valid_to and is_current."""
    in_time = Window.partitionBy(*LOAN_KEY).orderBy("extracted_at")
    states = deliveries.withColumn("_state", F.struct(*schemas.LOAN_FEED.fieldNames()))
    starts = states.withColumn("_before", F.lag("_state").over(in_time)).where("_before IS NULL OR NOT _before <=> _state")
    valid_to = F.lead("extracted_at").over(in_time)
    return starts.select(
        *schemas.LOAN_FEED.fieldNames(),
        F.col("extracted_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all loans in the history at `path`."""
    return loan_versions(read_partitioned(spark, path, schemas.LOAN_PORTFOLIO))


def book_at(versions: DataFrame, instant) -> DataFrame:
    """The loan book as it stood at an instant: the version of every loan and month valid then."""
    at = F.lit(instant).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
