"""Check SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each statement lives in a ``.sql`` file beside the job code in this package, named
after the job; tables are referred to by their names (``news_lines``, ``score_log``
...), registered as views over the same Parquet files.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out = {}
    for item in resources.files(__package__).joinpath("sql").iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out


ORACLE_SQL: dict[str, str] = _load()
