"""Headed CSV files of lending tables: writing and reading back exactly.

Written CSV has a header in file order, decimals with all their places, null
as an empty field, and text quoted when it holds a comma, quote or line
break; empty text is written as "".  Leading and trailing spaces of text are
kept.  Reading uses the same conventions, so a written table reads back as
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Marker for a quoted empty field while reading; it is turned back into "".
_EMPTY = "\u0001"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _EMPTY,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


# Text can hold line breaks, so files with text are read whole, one per task; this bounds them.
MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write df as headed CSV part files in the folder `path`, replacing earlier files."""
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV written by write_csv under a fixed schema."""
    has_text = any(isinstance(f.dataType, StringType) for f in schema.fields)
    df = spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", has_text).csv(path)
    cols = [
        F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)
