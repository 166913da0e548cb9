"""Tables that jobs write, and files without delivery times, feed the KPIs."""

import pytest

from lendkpi.operators.portfolio import top_geographies_by_npa
from lendkpi.plans import jobs, runs
from lendkpi.session import scratch_dir
from lendkpi.sources.feed import scan_feed_lines
from lendkpi.sources.tables import SchemaMismatchError, read_table


def test_written_tables_feed_the_kpis(spark, data_dir):
    base, out = f"{data_dir}/sf0.001", scratch_dir(spark, "layouts")
    loans, collections = read_table(spark, base, "loan_portfolio"), read_table(spark, base, "collections")
    jobs.write_partitioned(loans, f"{out}/loan_portfolio.parquet")
    jobs.write_partitioned(collections, f"{out}/collections.parquet")
    for run in (runs.run_aum_trend, runs.run_collection_efficiency):
        assert run(spark, out).collect() == run(spark, base).collect()
    files = spark.read.parquet(f"{out}/loan_portfolio.parquet").inputFiles()
    assert len(files) == loans.select("year", "month").distinct().count()


def test_csv_without_delivery_times_is_one_version_per_row(spark, data_dir):
    out = scratch_dir(spark, "layouts")
    loans = read_table(spark, f"{data_dir}/sf0.001", "loan_portfolio").drop("extracted_at").distinct()
    loans.write.option("header", True).csv(f"{out}/loan_portfolio.csv")
    got = read_table(spark, out, "loan_portfolio")
    assert got.columns == [*loans.columns, "extracted_at"]
    assert got.count() == loans.count()
    loans.drop("status").write.parquet(f"{out}/loan_portfolio.parquet")
    with pytest.raises(SchemaMismatchError):
        read_table(spark, out, "loan_portfolio")


def test_a_line_of_many_quotes_is_parsed(spark):
    header = "loan_id,month,year,product_type,disbursed_amount,outstanding_amount,status,customer_segment,geography,interest_rate,emi_amount,dpd_bucket"
    quotes = '""' * 50_000
    lines = [("f", 1, header), ("f", 2, f'1,1,2024,Home,1.00,1.00,Active,Retail,"a,{quotes}",1.00,1.00,0')]
    accepted, bad = scan_feed_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [len(r.geography) for r in accepted.collect()] == [50_002]
    assert bad.count() == 0


def test_ranks_count_groups_beyond_the_limit(spark, data_dir):
    row = read_table(spark, f"{data_dir}/sf0.001", "loan_portfolio").limit(1).collect()[0].asDict()
    rows = [row | {"loan_id": i, "status": "NPA", "geography": f"g{i}", "outstanding_amount": -100 * i} for i in range(1, 8)]
    schema = read_table(spark, f"{data_dir}/sf0.001", "loan_portfolio").schema
    from decimal import Decimal

    rows = [tuple((r | {"outstanding_amount": Decimal(r["outstanding_amount"])})[c] for c in schema.fieldNames()) for r in rows]
    got = top_geographies_by_npa(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.npa_rank for r in got) == [3, 4, 5, 6, 7]
