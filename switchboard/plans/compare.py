"""Compare a Spark result with a reference SQL result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):  # Decimal
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows: Iterable[Sequence], digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff_rows(got: Iterable[Sequence], want: Iterable[Sequence], digits: int = 9, show: int = 5) -> str:
    """Empty string when equal as multisets, else a short description of the differences."""
    g, w = normalise(got, digits), normalise(want, digits)
    if g == w:
        return ""
    extra, missing = g - w, w - g
    lines = [f"{sum(g.values())} rows vs {sum(w.values())} expected; {sum(extra.values())} unexpected, "
             f"{sum(missing.values())} missing"]
    lines += ["  + " + repr(r) for r in list(extra)[:show]]
    lines += ["  - " + repr(r) for r in list(missing)[:show]]
    return "\n".join(lines)
