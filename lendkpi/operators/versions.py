"""Choosing which delivered rows count.

Loan rows are delivered again when corrected; the current version of a loan
key is the one with the latest `extracted_at`.  Company tables and
collections may hold exact repeats, which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOAN_KEY = ("loan_id", "year", "month")


def current_loans(loans: DataFrame, key=LOAN_KEY, version: str = "extracted_at") -> DataFrame:
    """The row with the greatest `version` per loan key.

    Rows equal in key and version are copies, so which copy survives does not
    matter.  Planned as a per-key top-1: a partial group limit runs before the
    shuffle, so a key delivered many times costs one row per map task, and
    columns the caller never reads are pruned from the scan.
    """
    w = Window.partitionBy(*key).orderBy(F.col(version).desc())
    return loans.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats count once; nulls compare as equal."""
    return df.dropDuplicates()
