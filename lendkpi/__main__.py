"""Command line: run one query, write the report, or ingest a raw feed.

    python -m lendkpi query aum_trend /data/lending [--rows 20]
    python -m lendkpi report /data/lending /out/kpis.json --generated 2025-01-01T00:00:00
    python -m lendkpi ingest /data/lending /out/loans --quarantine /out/loans_quarantine

Works under spark-submit; the session comes from SparkSession.builder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import SparkSession

from lendkpi.plans import jobs, report, runs
from lendkpi.sources.tables import read_table


def _queries() -> list[str]:
    return sorted(n[len("run_"):] for n in dir(runs) if n.startswith("run_"))


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="lendkpi")
    sub = ap.add_subparsers(dest="cmd", required=True)
    q = sub.add_parser("query", help="run one query and print its rows")
    q.add_argument("name", choices=_queries())
    q.add_argument("base")
    q.add_argument("--rows", type=int, default=50)
    r = sub.add_parser("report", help="compute the KPIs and write the JSON report")
    r.add_argument("base")
    r.add_argument("out")
    r.add_argument("--generated", default=None)
    r.add_argument("--company", default=report.REPORT_DEFAULTS["company"])
    r.add_argument("--data-range", default=report.REPORT_DEFAULTS["data_range"])
    r.add_argument("--currency", default=report.REPORT_DEFAULTS["currency"])
    g = sub.add_parser("ingest", help="parse, validate and write the raw loan feed")
    g.add_argument("base")
    g.add_argument("out")
    g.add_argument("--quarantine", default=None)
    a = ap.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lendkpi").setLevel(logging.INFO)

    spark = SparkSession.builder.appName("lendkpi").getOrCreate()
    if a.cmd == "query":
        getattr(runs, f"run_{a.name}")(spark, a.base).show(a.rows, truncate=False)
    elif a.cmd == "report":
        generated = a.generated or dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
        report.kpi_report_job(
            spark, a.base, a.out, generated=generated, company=a.company, data_range=a.data_range, currency=a.currency
        )
    else:
        lines = read_table(spark, a.base, "portfolio_csv_lines")
        n = jobs.ingest_loan_feed(spark, lines, a.out, a.quarantine).count()
        print(f"wrote {n} loan rows to {a.out}")


if __name__ == "__main__":
    main()
