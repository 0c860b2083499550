"""Reference SQL, one file per query in ``sql/``, stating in plain (unoptimised) SQL what a query returns.

The files are written for DuckDB over the input tables registered as views under their own names.
A file may use another query's result as a subquery by writing ``@name``; ``reference_sql`` expands
these so that every returned statement is self-contained.  Files whose names start with '_' are
shared building blocks, not queries.  Tests compare each query with its SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"@([a-z_0-9]+)")


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"circular reference SQL include: {' -> '.join(seen + (name,))}")
    return _INCLUDE.sub(lambda m: _expand(m.group(1), raw, seen + (name,)), raw[name]).strip().rstrip(";")


def reference_sql(extra_dirs: tuple[Path, ...] = ()) -> dict[str, str]:
    """Expanded reference SQL by query name; files in ``extra_dirs`` may include the library's files."""
    raw = {}
    for d in (SQL_DIR, *extra_dirs):
        raw.update({p.stem: p.read_text() for p in sorted(Path(d).glob("*.sql"))})
    return {name: _expand(name, raw) + "\n" for name in raw if not name.startswith("_")}
