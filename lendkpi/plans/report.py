"""The single-document KPI report.

The document is assembled inside Spark: each KPI result becomes one JSON
array (`to_json` over a sorted `collect_list` of row structs), the summaries
become JSON objects, and one `concat` joins the pieces.  Every input is a
month-, cell- or geography-level result, so the one row that holds the
document is small whatever the size of the loan table.  The row is written
by one task as a single text file and moved to the requested path.

Layout::

    meta        {company, generated, data_range, currency}
    summaries   {kpi_cards{11}, col_by_product_<Y>{}, col_by_geo_<Y>{},
                 par_buckets_latest{6 or none}, top5_geo_npa[...]}
    timeseries  {<each KPI name>: [rows in the KPI's stated order]}
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkpi.plans import kpis, summaries
from lendkpi.sources.tables import load_tables, table_row_counts

log = logging.getLogger(__name__)

JSON_OPTS = {"ignoreNullFields": "false"}


# Sort order of each KPI's rows inside the report, matching its stated
# order: (kind, column, descending); kind "n" is numeric, "s" text.
_MONTHS = [("n", "year", False), ("n", "month", False)]
SORT_SPECS = {
    "aum_trend": _MONTHS,
    "npa_trend": _MONTHS,
    "collection_efficiency": [
        ("n", "year", False),
        ("n", "collection_efficiency_pct", True),
        ("s", "product_type", False),
        ("s", "geography", False),
    ],
    "nim": _MONTHS,
    "cost_to_income": _MONTHS,
    "par": _MONTHS,
    "disbursement_growth": _MONTHS,
    "pcr": _MONTHS,
    "top5_geo_npa": [
        ("n", "npa_contribution_pct", True),
        ("n", "npa_outstanding_crores", True),
        ("s", "geography", False),
    ],
}


def json_arrays(frames: dict[str, DataFrame], order=SORT_SPECS) -> DataFrame:
    """Rows (part, j): each frame's rows as one JSON array in its stated order.

    Every row becomes JSON text with a sort key of one common type, all
    frames are stacked, and a single aggregation gathers and sorts each
    frame's rows, so one shuffle serves every array.  Frames without rows
    produce no part; callers supply "[]" for them.
    """
    stacked = reduce(
        DataFrame.unionByName,
        [
            df.select(
                F.lit(name).alias("part"),
                _spec_key(order[name]).alias("k"),
                F.to_json(F.struct(*df.columns), JSON_OPTS).alias("j"),
            )
            for name, df in frames.items()
        ],
    )
    gathered = stacked.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("k", "j"))).alias("a"))
    return gathered.select(
        "part", F.concat(F.lit("["), F.array_join(F.transform("a", lambda x: x["j"]), ","), F.lit("]")).alias("j")
    )


def _spec_key(spec) -> Column:
    """A sort key of one fixed type for every spec, fields in spec order.

    Each position holds a null flag (nulls sort last), a number (negated
    when descending) and a text; the slot a kind does not use stays null.
    Rows of different frames never meet in one group, so only the shape
    has to agree.
    """
    fields = []
    n_used = s_used = 0
    for kind, col, desc in spec:
        c = F.col(col)
        if kind == "n":
            v, name = (-c.cast("double") if desc else c.cast("double")), f"n{n_used}"
            n_used += 1
        else:
            v, name = c.cast("string"), f"s{s_used}"
            s_used += 1
        fields.append((c.isNull().alias(f"f{len(fields)}"), v, kind))
    out = []
    for i in range(4):
        if i < len(fields):
            flag, v, kind = fields[i]
            num = v if kind == "n" else F.lit(None).cast("double")
            txt = v if kind == "s" else F.lit(None).cast("string")
        else:
            flag, num, txt = F.lit(False).alias(f"f{i}"), F.lit(None).cast("double"), F.lit(None).cast("string")
        out += [flag.alias(f"f{i}"), num.alias(f"n{i}"), txt.alias(f"s{i}")]
    return F.struct(*out)


def json_array(df: DataFrame, name: str) -> DataFrame:
    """One row, one column `j`: the rows of df as a JSON array in `name`'s stated order."""
    arr = json_arrays({name: df}).select("j")
    return arr.agg(F.coalesce(F.first("j"), F.lit("[]")).alias("j"))


def json_map(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row, one column `j`: {key: value} over df's rows, null keys left out."""
    entries = df.where(F.col(key).isNotNull()).select(F.struct(F.col(key).alias("k"), F.col(value).alias("v")).alias("e"))
    m = entries.agg(F.map_from_entries(F.sort_array(F.collect_list("e"))).alias("m"))
    return m.select(F.to_json("m", JSON_OPTS).alias("j"))


def json_object_row(df: DataFrame, columns, empty: str = "{}") -> DataFrame:
    """One row, one column `j`: the first row of df as an object, or `empty` if none."""
    obj = df.select(F.to_json(F.struct(*columns), JSON_OPTS).alias("j"))
    return obj.agg(F.coalesce(F.first("j"), F.lit(empty)).alias("j"))


def _quote(s: str) -> str:
    return '"' + s.replace("\\", "\\\\").replace('"', '\\"') + '"'


def summary_parts(results: dict[str, DataFrame], year: int | None = None) -> dict[str, DataFrame]:
    """The five summaries, each a one-row frame with one JSON column `j`."""
    cells = results["collection_efficiency"]
    return {
        "kpi_cards": summaries.kpi_cards(results).select(F.to_json(F.struct("*"), JSON_OPTS).alias("j")),
        "col_by_product": json_map(summaries.col_by_product(cells, year), "product_type", "collection_efficiency_pct"),
        "col_by_geo": json_map(summaries.col_by_geo(cells, year), "geography", "collection_efficiency_pct"),
        "par_buckets_latest": json_object_row(
            summaries.par_buckets_latest(results["par"]), summaries.BUCKET_COLUMNS
        ),
        "top5_geo_npa": json_array(results["top5_geo_npa"], "top5_geo_npa"),
    }


def _summary_year(results: dict[str, DataFrame], year: int | None) -> Column:
    cells = results["collection_efficiency"]
    return (F.lit(year) if year is not None else cells.agg(F.max("year")).scalar()).cast("int")


def _one_row(parts: dict[str, DataFrame]) -> DataFrame:
    """Put one-row, one-column (`j`) parts side by side in a single row.

    Stacking the parts and pivoting with one global aggregate needs no join.
    """
    stacked = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("part"), F.col("j")) for name, df in parts.items()],
    )
    return stacked.agg(*[F.max(F.when(F.col("part") == name, F.col("j"))).alias(name) for name in parts])


def summary_bundle(results: dict[str, DataFrame], year: int | None = None) -> DataFrame:
    """One row: summary_year and the five summaries as JSON text.

    kpi_cards (object of 11 cards), col_by_product and col_by_geo (objects
    keyed by product or geography for summary_year), par_buckets_latest
    (object of the six buckets, {} when PAR is empty) and top5_geo_npa (array
    of rows in rank order).  The year defaults to the latest year among the
    collection cells.
    """
    parts = summary_parts(results, year)
    return _one_row(parts).select(_summary_year(results, year).alias("summary_year"), *parts)


def build_document(
    results: dict[str, DataFrame],
    *,
    company: str,
    generated: str,
    data_range: str,
    currency: str,
    year: int | None = None,
) -> DataFrame:
    """One row with column `document`: the whole report as JSON text."""
    meta = F.to_json(
        F.struct(
            F.lit(company).alias("company"),
            F.lit(generated).alias("generated"),
            F.lit(data_range).alias("data_range"),
            F.lit(currency).alias("currency"),
        ),
        JSON_OPTS,
    )
    parts = summary_parts(results, year)
    del parts["top5_geo_npa"]
    arrays = json_arrays({name: results[name] for name in kpis.KPI_NAMES})
    stacked = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("part"), F.col("j")) for name, df in parts.items()]
        + [arrays.select(F.concat(F.lit("ts_"), F.col("part")).alias("part"), "j")],
    )
    cols = [F.max(F.when(F.col("part") == name, F.col("j"))).alias(name) for name in parts]
    cols += [
        F.coalesce(F.max(F.when(F.col("part") == f"ts_{name}", F.col("j"))), F.lit("[]")).alias(f"ts_{name}")
        for name in kpis.KPI_NAMES
    ]
    row = stacked.agg(*cols)
    summary_year = _summary_year(results, year)
    suffix = F.when(summary_year.isNull(), F.lit("")).otherwise(F.concat(F.lit("_"), summary_year.cast("string")))
    timeseries = [F.lit("{")]
    for i, name in enumerate(kpis.KPI_NAMES):
        timeseries += [F.lit(("," if i else "") + _quote(name) + ":"), F.col(f"ts_{name}")]
    timeseries.append(F.lit("}"))
    doc = F.concat(
        F.lit('{"meta":'),
        meta,
        F.lit(',"summaries":{"kpi_cards":'),
        F.col("kpi_cards"),
        F.lit(',"col_by_product'),
        suffix,
        F.lit('":'),
        F.col("col_by_product"),
        F.lit(',"col_by_geo'),
        suffix,
        F.lit('":'),
        F.col("col_by_geo"),
        F.lit(',"par_buckets_latest":'),
        F.col("par_buckets_latest"),
        F.lit(',"top5_geo_npa":'),
        F.col("ts_top5_geo_npa"),
        F.lit('},"timeseries":'),
        F.concat(*timeseries),
        F.lit("}"),
    )
    return row.select(doc.alias("document"))


def write_document(spark: SparkSession, doc: DataFrame, path: str) -> DataFrame:
    """Write the one-row document as a single file at `path`, replacing an earlier file.

    Spark writes a folder of part files; the single part is then renamed
    onto `path` with the Hadoop file system API, and the folder this call
    created is removed.
    """
    parts_dir = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    doc.coalesce(1).write.mode("errorifexists").text(parts_dir)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hparts = jvm.org.apache.hadoop.fs.Path(parts_dir)
    fs = hparts.getFileSystem(conf)
    part = [s.getPath() for s in fs.listStatus(hparts) if s.getPath().getName().startswith("part-")][0]
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(hparts.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(part, jvm.org.apache.hadoop.fs.Path(path), options)
    fs.delete(hparts, True)
    return spark.read.option("wholetext", True).text(path).select(F.col("value").alias("document"))


REPORT_DEFAULTS = {
    "company": "Lending company",
    "data_range": "",
    "currency": "INR",
}


def log_row_counts(spark: SparkSession, what: str, frames: dict[str, DataFrame]) -> None:
    for r in table_row_counts(spark, frames).collect():
        log.info("%s %s: %d rows", what, r["table_name"], r["row_count"])


def report_json(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    path: str,
    *,
    generated: str,
    company: str = REPORT_DEFAULTS["company"],
    data_range: str = REPORT_DEFAULTS["data_range"],
    currency: str = REPORT_DEFAULTS["currency"],
    year: int | None = None,
    dedupe: bool = True,
    count_rows: bool = False,
) -> DataFrame:
    """Compute the nine KPIs and summaries over `tables` and write the report document.

    Without `dedupe` every collections row counts, also ones that look alike.
    With `count_rows` the number of rows of every KPI is logged.
    """
    results = kpis.kpi_results(tables, materialize=True, ordered=False, dedupe=dedupe)
    if count_rows:
        log_row_counts(spark, "computed", results)
    doc = build_document(
        results, company=company, generated=generated, data_range=data_range, currency=currency, year=year
    )
    return write_document(spark, doc, path)


def kpi_report_job(spark: SparkSession, base: str, path: str, *, generated: str, **params) -> DataFrame:
    """The whole run: load the four tables, check schemas, compute, write the report.

    A missing table or a schema mismatch fails before anything is written.
    Row counts per table are logged.
    """
    tables = load_tables(spark, base)
    log_row_counts(spark, "loaded", tables)
    return report_json(spark, tables, path, generated=generated, **params)
