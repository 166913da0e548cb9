"""Reading the lending tables under fixed schemas.

A table named `name` is looked for under a base folder as `name.parquet`
(file or folder) and then as `name.csv` (headed CSV, columns in file order).
Parquet is checked column by column against the fixed schema; CSV is read
with the fixed schema and `enforceSchema=False`, so Spark compares the header
with the schema and binds nothing by position silently.

Two layouts besides the fixed one are taken as well: tables partitioned by
year and month, whose partition columns Spark puts last, and tables without
`extracted_at`, which hold one version per row and get a null there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendkpi.schemas import REPORT_TABLES, TABLES


PARTITIONS = ("year", "month")


class SchemaMismatchError(ValueError):
    """A table's columns differ in name, order or type from its fixed schema."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on the file system Spark resolves it to (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_path(spark: SparkSession, base: str, name: str) -> tuple[str, str]:
    """Location and format of table `name` under `base`; raises if absent."""
    for fmt in ("parquet", "csv"):
        path = f"{base.rstrip('/')}/{name}.{fmt}"
        if path_exists(spark, path):
            return path, fmt
    raise FileNotFoundError(f"table {name!r} not found under {base!r}")


def _in_file_order(name: str, df: DataFrame) -> DataFrame:
    """df in file order if its layout is one of the known others, else df as it is."""
    names = TABLES[name].fieldNames()
    undated = [c for c in names if c != "extracted_at"]
    for layout in (names, undated):
        if df.columns in (layout, [c for c in layout if c not in PARTITIONS] + list(PARTITIONS)):
            missing = F.lit(None).cast("timestamp").alias("extracted_at")
            return df.select(*[c if c in layout else missing for c in names])
    return df


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Fail, naming the table and column, unless df has exactly the fixed columns."""
    expected = TABLES[name]
    df = _in_file_order(name, df)
    got = df.schema.fields
    for i, field in enumerate(expected.fields):
        if i >= len(got):
            raise SchemaMismatchError(f"{name}: missing column {field.name!r}")
        if got[i].name != field.name:
            raise SchemaMismatchError(
                f"{name}: column {i + 1} is {got[i].name!r}, expected {field.name!r}"
            )
        if got[i].dataType != field.dataType:
            raise SchemaMismatchError(
                f"{name}: column {field.name!r} has type {got[i].dataType.simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if len(got) > len(expected.fields):
        raise SchemaMismatchError(f"{name}: unexpected column {got[len(expected.fields)].name!r}")
    return df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One lending table under its fixed schema."""
    path, fmt = table_path(spark, base, name)
    if fmt == "parquet":
        return check_schema(name, spark.read.parquet(path))
    reader = spark.read.option("header", True)
    schema = TABLES[name]
    undated = StructType([f for f in schema.fields if f.name != "extracted_at"])
    if reader.csv(path).columns == undated.fieldNames():
        schema = undated
    rows = reader.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)
    return _in_file_order(name, rows)


def load_tables(
    spark: SparkSession, base: str, names=REPORT_TABLES, *, register: bool = True
) -> dict[str, DataFrame]:
    """Read the named tables, checking every schema before any is registered.

    With `register`, each table becomes a temporary view under its name,
    replacing an earlier view of that name.
    """
    frames = {name: read_table(spark, base, name) for name in names}
    if register:
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
    return frames


def table_row_counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (stored rows, repeats included)."""
    parts = [
        df.groupBy().count().selectExpr(f"'{name}' AS table_name", "count AS row_count")
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
