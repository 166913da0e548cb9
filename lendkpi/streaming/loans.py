"""Streams of loan deliveries.

Deliveries land as Parquet files in a folder and are read with Structured
Streaming.  Each micro-batch is applied by `foreachBatch` with work that is
idempotent, so a batch replayed after a failure or restart leaves the same
result; the streaming checkpoint records which files were consumed.

- `start_portfolio_refresh`: keeps a state table of loan versions, to which
  batches only add, and a monthly portfolio table of which each batch
  rewrites the months it touches.
- `start_loan_dedupe`: appends each distinct delivered row to a sink table
  exactly once, comparing a batch only with the sink months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendkpi import schemas
from lendkpi.functions.exprs import as_double, period, r2, to_crores
from lendkpi.operators.portfolio import monthly_book
from lendkpi.plans.jobs import read_latest, read_partitioned, table_exists, upsert_latest, write_partitioned

ROW_KEY = ("loan_id", "year", "month", "extracted_at")


def delivery_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Loan deliveries arriving as Parquet files under `source_dir`, as a stream."""
    r = spark.readStream.schema(schemas.LOAN_PORTFOLIO)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def _start(stream: DataFrame, fn, checkpoint_path: str, available_now: bool, name: str | None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_path)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def monthly_figures(current: DataFrame) -> DataFrame:
    """Per month with any current row: live_rows, aum_crores (null with no live row), disbursement_crores."""
    book = monthly_book(current, current=False, par=(), buckets=())
    return book.select(
        "year",
        "month",
        F.col("live_rows").cast("long").alias("live_rows"),
        r2(to_crores("live_bal")).cast("decimal(20,2)").alias("aum_crores"),
        r2(to_crores("disbursed")).cast("decimal(20,2)").alias("disbursement_crores"),
    )


MONTHLY_SCHEMA = "year int, month int, live_rows bigint, aum_crores decimal(20,2), disbursement_crores decimal(20,2)"


def refresh_batch(spark: SparkSession, batch: DataFrame, state_path: str, monthly_path: str) -> list:
    """Apply one batch: add it to the state table, then recompute the months it touches.

    A batch applied again after a stop, at whatever point, gives the same tables:
    the state only gains repeats, and the months are recomputed from all of it.
    """
    upsert_latest(state_path, batch)
    touched = [(r["year"], r["month"]) for r in batch.select("year", "month").distinct().collect()]
    if touched:
        keys = [y * 12 + m for y, m in touched]
        state = read_latest(spark, state_path).where((F.col("year") * 12 + F.col("month")).isin(*keys))
        write_partitioned(monthly_figures(state), monthly_path, dynamic=True)
    return touched


def start_portfolio_refresh(
    spark: SparkSession,
    source_dir: str,
    state_path: str,
    monthly_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Keep the monthly portfolio table current from a folder of loan deliveries."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            refresh_batch(spark, batch, state_path, monthly_path)
        finally:
            batch.unpersist()

    return _start(delivery_stream(spark, source_dir, max_files_per_trigger), apply, checkpoint_path, available_now, name)


def read_monthly_portfolio(spark: SparkSession, monthly_path: str) -> DataFrame:
    """The monthly portfolio table with money as doubles."""
    df = spark.read.schema(MONTHLY_SCHEMA).option("basePath", monthly_path).parquet(monthly_path)
    return df.select(
        "year", "month", "live_rows", as_double("aum_crores").alias("aum_crores"),
        as_double("disbursement_crores").alias("disbursement_crores"),
    ).orderBy("year", "month")


def read_aum_trend(spark: SparkSession, monthly_path: str) -> DataFrame:
    """AUM per month with a live loan, from the monthly portfolio table."""
    df = spark.read.schema(MONTHLY_SCHEMA).option("basePath", monthly_path).parquet(monthly_path)
    return (
        df.where(F.col("live_rows") > 0)
        .select("year", "month", as_double("aum_crores").alias("aum_crores"), period().alias("period"))
        .orderBy("year", "month")
    )


def dedupe_batch(spark: SparkSession, batch: DataFrame, sink_path: str) -> None:
    """Append the batch's rows not yet in the sink; rows are identified by ROW_KEY."""
    rows = batch.dropDuplicates(list(ROW_KEY))
    if table_exists(spark, sink_path):
        touched = [r["t"] for r in rows.select((F.col("year") * 12 + F.col("month")).alias("t")).distinct().collect()]
        if not touched:
            return
        present = read_partitioned(spark, sink_path, schemas.LOAN_PORTFOLIO).where(
            (F.col("year") * 12 + F.col("month")).isin(*touched)
        ).select(*ROW_KEY)
        rows = rows.join(present, list(ROW_KEY), "left_anti")
    rows.select(*schemas.LOAN_PORTFOLIO.fieldNames()).sortWithinPartitions("year", "month").write.mode(
        "append"
    ).partitionBy("year", "month").parquet(sink_path)


def start_loan_dedupe(
    spark: SparkSession,
    source_dir: str,
    sink_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Copy deliveries into a sink table, each distinct row exactly once across restarts."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            dedupe_batch(spark, batch, sink_path)
        finally:
            batch.unpersist()

    return _start(delivery_stream(spark, source_dir, max_files_per_trigger), apply, checkpoint_path, available_now, name)


def read_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    return read_partitioned(spark, sink_path, schemas.LOAN_PORTFOLIO)
