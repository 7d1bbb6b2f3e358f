"""Reference SQL (DuckDB dialect) stating what the exact queries return.

Each ``sql/<query>.sql`` file is written over the raw source tables,
registered as views under their own names.  ``{{name}}`` includes another
file's query, so composite queries restate their parts once.  Files whose
name starts with ``_`` are shared fragments, not queries.  Queries whose
result depends on a fitted model or a sketch have no file.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()


def expand(name: str) -> str:
    """The full SQL text of query ``name`` with every include resolved."""
    return _INCLUDE.sub(lambda m: expand(m.group(1)), _raw(name))


def reference_sql() -> dict[str, str]:
    """Query name to complete DuckDB SQL for every query with a reference statement."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
    return {name: expand(name) for name in names}
