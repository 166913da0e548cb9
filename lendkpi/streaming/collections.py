"""Monthly collection totals from a stream of collection rows.

Rows arrive as Parquet files in any order.  Exact repeats share their
extraction day, so each micro-batch is compared with the digests kept for the
days it holds; no row is dropped for being old.  Digests are written under
their batch id, and a batch that runs again ignores its own.

A row counts toward its (year, month) only if it was extracted at most
`lateness_days` after the first instant of the following month; later rows
are dropped and counted.  That test depends on the row alone, so each
micro-batch reduces to per-month partial sums written under its batch id
(replacing that batch's earlier partials on a replay).  The final totals add
the partials, exactly, in decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendkpi import schemas
from lendkpi.functions.exprs import as_double, pct, period, r2
from lendkpi.sources.tables import path_exists

PARTIAL_SCHEMA = (
    "year int, month int, due decimal(38,2), collected decimal(38,2), late_rows bigint, counted_rows bigint, batch_id bigint"
)
SEEN_SCHEMA = "digest binary, batch_id bigint, day date"


def collection_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schemas.COLLECTIONS)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def count_deadline(lateness_days: int) -> F.Column:
    """First instant (UTC) of the month after the row's month, plus the lateness."""
    y, m = F.col("year"), F.col("month")
    next_y = F.when(m == 12, y + 1).otherwise(y)
    next_m = F.when(m == 12, F.lit(1)).otherwise(m + 1)
    start = F.make_timestamp(next_y, next_m, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return start + F.make_dt_interval(F.lit(lateness_days))


def batch_partials(batch: DataFrame, lateness_days: int, batch_id: int) -> DataFrame:
    on_time = F.col("extracted_at") <= count_deadline(lateness_days)
    return batch.groupBy("year", "month").agg(
        F.sum(F.when(on_time, F.col("amount_due"))).cast("decimal(38,2)").alias("due"),
        F.sum(F.when(on_time, F.col("amount_collected"))).cast("decimal(38,2)").alias("collected"),
        F.count(F.when(~on_time, 1)).alias("late_rows"),
        F.count(F.when(on_time, 1)).alias("counted_rows"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )


def _digest() -> F.Column:
    return F.unhex(F.sha2(F.to_json(F.struct(*schemas.COLLECTIONS.fieldNames())), 256))


def unseen_rows(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """The batch's distinct rows that no earlier batch held, with columns digest and day."""
    spark = batch.sparkSession
    rows = batch.distinct().withColumns({"digest": _digest(), "day": F.to_date("extracted_at")})
    if not path_exists(spark, seen_path):
        return rows
    days = [r.day for r in rows.select("day").distinct().collect()]
    seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_path).where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
    return rows.join(seen, ["day", "digest"], "left_anti")


def start_collections_monthly(
    spark: SparkSession,
    source_dir: str,
    partials_path: str,
    checkpoint_path: str,
    *,
    lateness_days: int = 60,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start the stream that maintains per-batch monthly partial totals.

    Row digests are kept beside them, in the folder `<partials_path>_seen`.
    """
    stream = collection_stream(spark, source_dir, max_files_per_trigger)
    seen_path = f"{partials_path.rstrip('/')}_seen"

    def replace_batch(df: DataFrame, path: str, *by: str) -> None:
        w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        w.partitionBy("batch_id", *by).parquet(path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = unseen_rows(batch, seen_path, batch_id).persist()
        replace_batch(batch_partials(rows, lateness_days, batch_id), partials_path)
        digests = rows.select("digest", "day", F.lit(batch_id).cast("long").alias("batch_id"))
        replace_batch(digests.hint("rebalance", F.col("day")), seen_path, "day")
        rows.unpersist()

    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def monthly_totals(spark: SparkSession, partials_path: str) -> DataFrame:
    """Final monthly totals: collected over due and late rows, from all batch partials."""
    p = spark.read.schema(PARTIAL_SCHEMA).option("basePath", partials_path).parquet(partials_path)
    m = p.groupBy("year", "month").agg(
        F.sum("due").alias("due"),
        F.sum("collected").alias("collected"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("counted_rows").alias("counted"),
    )
    return m.select(
        "year",
        "month",
        period().alias("period"),
        as_double(r2("due")).alias("total_due"),
        as_double(r2("collected")).alias("total_collected"),
        as_double(pct("collected", "due")).alias("collection_efficiency_pct"),
        F.col("late_rows").cast("long").alias("late_rows"),
    ).orderBy("year", "month")
