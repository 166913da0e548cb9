"""Portfolio figures as they were known at each month-end close.

A month's books close on a fixed day of the next month.  What a close knew of
a booking month is every loan's latest delivery before that instant; later
deliveries restate the month at later closes.  All closes stay in one stored
table, partitioned by close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StructField, StructType

from lendkpi.functions.exprs import as_double, is_live, is_npa, ordinal, pct, r2, to_crores
from lendkpi.operators.versions import LOAN_KEY

CLOSE_DAY = 6
CLOSE = ("close_year", "close_month")
SECONDS_PER_DAY = 86_400

# Besides its booking months, every close keeps one row without a month, which records that it was taken.
CLOSES = StructType(
    [StructField(c, IntegerType()) for c in (*CLOSE, "year", "month")]
    + [StructField("aum_crores", DecimalType(28, 2)), StructField("gnpa_pct", DecimalType(18, 2))]
)


def first_close(extracted_at: str | Column, close_day: int = CLOSE_DAY) -> Column:
    """Ordinal of the first month whose close comes after an instant (months and days in UTC)."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(extracted_at) / SECONDS_PER_DAY).cast("int"))
    return ordinal(F.year(day), F.month(day)) - F.when(F.day(day) < close_day, 1).otherwise(0)


def _year(t: Column) -> Column:
    return F.floor((t - 1) / 12).cast("int")


def _month(t: Column) -> Column:
    return ((t - 1) % 12 + 1).cast("int")


def figures_at_closes(loans: DataFrame, close_day: int = CLOSE_DAY) -> DataFrame:
    """Live balance and NPA share of every booking month at every close from its own on.

    A delivery counts from the first close after it until the next delivery of
    its loan and month takes over, so each adds its balance at one close and
    takes it back at another; running sums of these changes give all closes
    from one pass over the loans.
    """
    t = ordinal()
    in_time = Window.partitionBy(*LOAN_KEY).orderBy("extracted_at")
    since = F.greatest(t, first_close("extracted_at", close_day))
    versions = loans.where(t.isNotNull()).select(
        t.alias("booked"),
        since.alias("since"),
        F.lead(since).over(in_time).alias("until"),
        F.when(is_live(), F.col("outstanding_amount")).alias("bal"),
        F.when(is_npa(), F.col("outstanding_amount")).alias("npa"),
    )
    change = lambda at, sign: F.struct(
        F.col(at).alias("close"),
        F.when(F.col("bal").isNotNull(), sign).otherwise(0).alias("n"),
        (F.coalesce("bal", F.lit(0)) * sign).alias("bal"),
        (F.coalesce("npa", F.lit(0)) * sign).alias("npa"),
    )
    changes = versions.where("bal IS NOT NULL AND NOT since <=> until").select(
        "booked", F.inline(F.array(change("since", 1), change("until", -1)))
    )
    months = loans.select(t.alias("booked")).where("booked IS NOT NULL").distinct()
    closes = months.agg(F.collect_set("booked")).scalar()
    grid = months.select("booked", F.explode(closes).alias("close")).where("close >= booked")
    steps = (
        changes.where("close IS NOT NULL")
        .groupBy("booked", "close")
        .agg(*[F.sum(c).alias(c) for c in ("n", "bal", "npa")])
        .withColumn("taken", F.lit(False))
        .unionByName(grid.withColumn("taken", F.lit(True)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("booked").orderBy("close")
    known = steps.select("booked", "close", "taken", *[F.sum(c).over(so_far).alias(c) for c in ("n", "bal", "npa")])
    rows = known.where("taken AND n > 0").select(
        "close", "booked", r2(to_crores("bal")).alias("aum_crores"), pct("npa", "bal").alias("gnpa_pct")
    )
    taken = months.select(F.col("booked").alias("close"), F.lit(None).cast("int").alias("booked"))
    return rows.unionByName(taken, allowMissingColumns=True).select(
        _year(F.col("close")).alias("close_year"),
        _month(F.col("close")).alias("close_month"),
        _year(F.col("booked")).alias("year"),
        _month(F.col("booked")).alias("month"),
        F.col("aum_crores").cast("decimal(28,2)").alias("aum_crores"),
        F.col("gnpa_pct").cast("decimal(18,2)").alias("gnpa_pct"),
    )


def record_closes(
    loans: DataFrame, path: str, *, close: tuple[int, int] | None = None, close_day: int = CLOSE_DAY
) -> None:
    """Store the figures of all closes, or of one (year, month); only the rows of these closes are replaced."""
    figures = figures_at_closes(loans, close_day)
    if close:
        figures = figures.where((F.col("close_year") == close[0]) & (F.col("close_month") == close[1]))
    writer = figures.repartition(*CLOSE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*CLOSE).parquet(path)


def read_closes(spark: SparkSession, path: str) -> DataFrame:
    """All stored closes, each booking month with its change since the close before."""
    stored = spark.read.schema(CLOSES).parquet(path)
    at = ordinal("close_year", "close_month")
    order = stored.where("year IS NULL").select(at.alias("at"), F.lag(at).over(Window.orderBy(at)).alias("before"))
    figures = stored.where("year IS NOT NULL").withColumn("at", at).join(order, "at")
    earlier = figures.select(F.col("at").alias("before"), "year", "month", F.col("aum_crores").alias("was"))
    return (
        figures.join(earlier, ["before", "year", "month"], "left")
        .select(
            *CLOSE,
            "year",
            "month",
            as_double("aum_crores").alias("aum_crores"),
            as_double("gnpa_pct").alias("gnpa_pct"),
            as_double(F.col("aum_crores") - F.col("was")).alias("restated_crores"),
        )
        .orderBy(*CLOSE, "year", "month")
    )
