"""Every query with reference SQL returns exactly what the SQL returns in DuckDB."""

import os
import re

import pytest

import oracle
from lendkpi.reference_sql import reference_sql, reference_sql_names
from lendkpi.plans import runs

SCALES = ("sf0.01", "odd")


def _ordered(sql: str) -> bool:
    return re.search(r"^ORDER BY", sql, re.M) is not None


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    sql = reference_sql(name)
    got = oracle.rows_of_spark(getattr(runs, f"run_{name}")(spark, base))
    want = oracle.rows_of_sql(oracle.duck(base), sql)
    assert oracle.diff(got, want, ordered=_ordered(sql)) == ""
