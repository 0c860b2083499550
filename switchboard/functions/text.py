"""Column expressions for names, numbers and free-text answers.

All of these compile to JVM expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "no value" in the chat exports, matched exactly.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-nan", "#N/A", "<NA>"]

_OUTER_SPACE = r"^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks); ``trim`` keeps tabs."""
    return F.regexp_replace(col_of(c), _OUTER_SPACE, "")


def null_if_missing(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """A cell that equals a missing-value token becomes null; anything else is kept unchanged."""
    c = col_of(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def is_answered(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when a cell is neither null nor a missing-value token."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(list(tokens))


def name_stem(c: str | Column) -> Column:
    """Office name up to the first '(' with outer white space removed: 'Oak (North)' -> 'Oak'."""
    return strip_space(F.substring_index(col_of(c), "(", 1))


def clean_name(c: str | Column) -> Column:
    """Hand-kept sheet name: commas removed, outer white space stripped, inner spacing and case kept."""
    return strip_space(F.translate(col_of(c), ",", ""))


def squash_name(c: str | Column) -> Column:
    """Comparison form of a name: commas removed, lower case, white-space runs made one space, trimmed."""
    c = F.lower(F.translate(col_of(c), ",", ""))
    return strip_space(F.regexp_replace(c, r"\s+", " "))


def cluster_key(c: str | Column) -> Column:
    """Comparison form of the part of a name before its first bracket."""
    return squash_name(F.substring_index(col_of(c), "(", 1))


def number_parts(c: str | Column) -> Column:
    """The distinct '|'-separated alternatives of an office number, as an array (null for null)."""
    return F.array_distinct(F.split(col_of(c), r"\|"))


def merge_text(*cols: str | Column) -> Column:
    """Concatenate answers in order, a null counting as the empty string (it never coalesces)."""
    return F.concat_ws("", *[col_of(c) for c in cols])


def normalize_postcode(c: str | Column) -> Column:
    """Upper-case, remove every space, then put one space before the last three characters.

    Not a validation: 'wd23' gives 'W D23' and an empty value gives a single space.
    """
    p = F.replace(F.upper(col_of(c)), F.lit(" "), F.lit(""))
    head = F.substring(p, F.lit(1), F.greatest(F.length(p) - 3, F.lit(0)))
    return F.concat(head, F.lit(" "), F.right(p, F.lit(3)))


def truncate_text(c: str | Column, n: int) -> Column:
    """Keep the first ``n`` characters."""
    return F.substring(col_of(c), 1, n)


def blank_missing(c: str | Column) -> Column:
    """A null answer, or exactly 'nan', becomes the empty string."""
    c = col_of(c)
    return F.when(c.isNull() | (c == F.lit("nan")), F.lit("")).otherwise(c)


def map_lookup(c: str | Column, mapping: dict[str, str]) -> Column:
    """Value of ``mapping`` for the whole text of ``c``, or null when it is not a key."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_of(c))


def remap_key(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace a value that equals a key of ``mapping`` as a whole; others pass through."""
    c = col_of(c)
    return F.coalesce(map_lookup(c, mapping), c)
