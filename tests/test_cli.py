"""The command line runs a query end to end in its own process."""

import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def _run(cwd, *args):
    options = "--conf spark.ui.enabled=false pyspark-shell"
    env = {**os.environ, "PYTHONPATH": str(ROOT), "PYSPARK_SUBMIT_ARGS": options}
    command = [sys.executable, "-m", "lendkpi", *args]
    out = subprocess.run(command, capture_output=True, text=True, env=env, timeout=600, cwd=cwd)
    assert out.returncode == 0, out.stderr[-2000:]
    return out


def test_query_command_prints_rows(data_dir):
    out = _run(ROOT, "query", "yearly_pnl_summary", os.path.join(data_dir, "sf0.001"))
    assert "cost_to_income_pct" in out.stdout and "2023" in out.stdout


def test_report_command_shows_row_counts(data_dir, tmp_path):
    out = _run(tmp_path, "report", os.path.join(data_dir, "sf0.001"), str(tmp_path / "kpis.json"))
    assert "loaded profit_loss: " in out.stderr
    assert (tmp_path / "kpis.json").exists()
