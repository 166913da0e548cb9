"""The feed parser against a line-by-line parse with Python's csv module."""

import csv
import os
import re
from decimal import Decimal

import pytest

from lendkpi import schemas
from lendkpi.sources.feed import FEED_HEADER, scan_feed_lines
from lendkpi.sources.tables import read_table

INT = re.compile(r"^[+-]?[0-9]+$")


def _dec_ok(s, p, sc):
    return re.fullmatch(rf"[+-]?[0-9]{{1,{p - sc}}}(\.[0-9]{{1,{sc}}})?", s) is not None


def brute_force(rows):
    """Accepted (file_name, line_no, values...) and quarantined (file_name, line_no, reason)."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    accepted, quarantined = [], []
    for f, lines in files.items():
        lines.sort()
        text = {n: l[:-1] if l.endswith("\r") else l for n, l in lines}
        head = text.get(1)
        if head is not None:
            head = head.lstrip("\ufeff") if head.startswith("\ufeff") else head
        if head != FEED_HEADER:
            quarantined.append((f, lines[0][0], "header_mismatch"))
            continue
        for n, t in sorted(text.items()):
            if n == 1 or t.strip() == "" or t.startswith("#"):
                continue
            raw = next(csv.reader([t], quotechar='"', doublequote=True, strict=False))
            quoted = _quoted_flags(t)
            if len(raw) != 12:
                quarantined.append((f, n, "field_count"))
                continue
            vals, bad = [], []
            for v, q, fld in zip(raw, quoted, schemas.LOAN_FEED.fields):
                if not q and v in ("", "NA"):
                    vals.append(None)
                    continue
                t_name = fld.dataType.typeName()
                if t_name in ("integer", "long"):
                    ok = INT.match(v) is not None and (t_name == "long" or -(2**31) <= int(v) < 2**31)
                    vals.append(int(v) if ok else None)
                elif t_name == "decimal":
                    ok = _dec_ok(v, fld.dataType.precision, fld.dataType.scale)
                    vals.append(Decimal(v) if ok else None)
                else:
                    ok = True
                    vals.append(v)
                if not ok:
                    bad.append(fld.name)
            if bad:
                quarantined.append((f, n, "bad_value:" + ",".join(bad)))
            else:
                accepted.append((f, n, *vals))
    return accepted, quarantined


def _quoted_flags(line):
    flags, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            flags.append(True)
            i += 1
            while i < n:
                if line[i] == '"' and i + 1 < n and line[i + 1] == '"':
                    i += 2
                elif line[i] == '"':
                    i += 1
                    break
                else:
                    i += 1
            while i < n and line[i] != ",":
                i += 1
        else:
            flags.append(False)
            while i < n and line[i] != ",":
                i += 1
        if i >= n:
            return flags
        i += 1


def _norm(r):
    return tuple(float(v) if isinstance(v, Decimal) else v for v in r)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_matches_line_by_line_parse(spark, data_dir, scale):
    lines = read_table(spark, os.path.join(data_dir, scale), "portfolio_csv_lines")
    accepted, quarantine = scan_feed_lines(lines)
    want_acc, want_q = brute_force([tuple(r) for r in lines.collect()])
    assert sorted(map(_norm, accepted.collect())) == sorted(map(_norm, want_acc))
    got_q = sorted((r.file_name, r.line_no, r.reason) for r in quarantine.collect())
    assert got_q == sorted(want_q)


def test_odd_lines(spark):
    # Made-up feed lines covering quoting, nulls, bad values and a rejected file.
    h = FEED_HEADER
    rows = [
        ("a.csv", 1, "\ufeff" + h + "\r"),
        ("a.csv", 2, '1,1,2024,Home,"1,000.00",5.00,Active,Retail,"Tier 1, North",12.00,0.10,0\r'),
        ("a.csv", 3, '2,1,2024,"Ho""me",10.00,NA,Active,"",Metro,12.00,,30'),
        ("a.csv", 4, "3,1,2024,Home,10.00,5.00,Active,Retail,Metro,12.00,0.10"),
        ("a.csv", 5, "   "),
        ("a.csv", 6, "# rows: 4"),
        ("a.csv", 7, "4,13,2024,Home,#VALUE!,5.00,Active,Retail,Metro,12.00,0.10,0 "),
        ("b.csv", 1, "loan_id,year,month"),
        ("b.csv", 2, "5,2024,1"),
    ]
    lines = spark.createDataFrame(rows, schemas.FEED_LINES)
    accepted, quarantine = scan_feed_lines(lines)
    acc = {r.line_no: r for r in accepted.collect()}
    assert set(acc) == {3}
    assert acc[3].product_type == 'Ho"me'
    assert acc[3].outstanding_amount is None and acc[3].customer_segment == "" and acc[3].emi_amount is None
    q = sorted((r.file_name, r.line_no, r.reason) for r in quarantine.collect())
    assert q == [
        ("a.csv", 2, "bad_value:disbursed_amount"),
        ("a.csv", 4, "field_count"),
        ("a.csv", 7, "bad_value:disbursed_amount,dpd_bucket"),
        ("b.csv", 1, "header_mismatch"),
    ]


def _breaks_rule(r):
    """Loan rule checks in plain Python, with SQL's null semantics."""
    (_, _, loan_id, month, year, product, disb, out, status, seg, geo, rate, emi, dpd) = r
    if loan_id is None or month is None or year is None:
        return True
    return (
        status not in ("Active", "Closed", "NPA", "Written-off")
        or product not in ("Personal", "Business", "Home", "Vehicle")
        or geo not in ("Metro", "Tier1", "Tier2", "Rural")
        or not 1 <= month <= 12
        or (disb is not None and disb < 0)
        or (out is not None and out < 0)
        or dpd not in (0, 30, 60, 90, 180, 360)
        or (status in ("Closed", "Written-off") and out is not None and out != 0)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_line_by_line_version(spark, data_dir, scale):
    import tempfile

    from lendkpi.plans import jobs

    lines = read_table(spark, os.path.join(data_dir, scale), "portfolio_csv_lines")
    accepted, _ = brute_force([tuple(r) for r in lines.collect()])
    best = {}
    for r in accepted:
        if _breaks_rule(r):
            continue
        key = (r[2], r[4], r[3])
        if key not in best or (r[0], r[1]) > (best[key][0], best[key][1]):
            best[key] = r
    want = sorted(_norm(r[2:]) for r in best.values())
    out = tempfile.mkdtemp(prefix="lendkpi-ingest-")
    got = sorted(_norm(r) for r in jobs.ingest_loan_feed(spark, lines, out + "/t").collect())
    assert got == want
