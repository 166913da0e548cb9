"""DuckDB SQL stating what several queries return, used to test them.

Each `<name>.sql` file in a `sql` folder beside the query's code computes the
result of the query of that name over tables registered as views under
their own names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.glob("*/sql/*.sql"))}


def reference_sql(name: str) -> str:
    return _files()[name].read_text()


def reference_sql_names() -> list[str]:
    return sorted(_files())
