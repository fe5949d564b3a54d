"""Column filters of the review lists, as predicates Catalyst can push and fuse.

Text matching ignores case by lower-casing both sides with Spark's ``lower`` (the Unicode
default mapping). Apart from the blank filters, text is neither trimmed nor normalized: a decomposed umlaut differs from a
precomposed one, just as the review screen compares them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_OPS = ("contains", "not_contains", "equals", "not_equal", "starts_with", "ends_with", "blank", "not_blank")
NUMBER_OPS = ("eq", "ne", "lt", "le", "gt", "ge", "in_range")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_filter(column: Column | str, op: str, value: str | None = None, *, null_as_empty: bool = True) -> Column:
    """Case-insensitive text predicate.

    With ``null_as_empty`` a NULL cell is compared as the empty string (the decided lists);
    without it a NULL cell never matches (the pending list's prefix filter).
    """
    c = _col(column)
    cell = F.lower(F.coalesce(c, F.lit(""))) if null_as_empty else F.lower(c)
    needle = F.lower(F.lit(value if value is not None else ""))
    if op == "contains":
        return F.coalesce(F.contains(cell, needle), F.lit(False))
    if op == "not_contains":
        return F.coalesce(~F.contains(cell, needle), F.lit(False))
    if op == "equals":
        return F.coalesce(cell == needle, F.lit(False))
    if op == "not_equal":
        return F.coalesce(cell != needle, F.lit(False))
    if op == "starts_with":
        return F.coalesce(F.startswith(cell, needle), F.lit(False))
    if op == "ends_with":
        return F.coalesce(F.endswith(cell, needle), F.lit(False))
    if op == "blank":
        return F.trim(F.coalesce(c, F.lit(""))) == F.lit("")
    if op == "not_blank":
        return F.trim(F.coalesce(c, F.lit(""))) != F.lit("")
    raise ValueError(f"unknown text filter {op!r}; expected one of {TEXT_OPS}")


def number_filter(column: Column | str, op: str, value: float, value_to: float | None = None) -> Column:
    """Numeric predicate; ``in_range`` excludes both ends. A NULL cell never matches."""
    c = _col(column)
    if op == "in_range":
        if value_to is None:
            raise ValueError("in_range needs value_to")
        pred = (c > F.lit(value)) & (c < F.lit(value_to))
    else:
        comparisons = {
            "eq": c == F.lit(value),
            "ne": c != F.lit(value),
            "lt": c < F.lit(value),
            "le": c <= F.lit(value),
            "gt": c > F.lit(value),
            "ge": c >= F.lit(value),
        }
        if op not in comparisons:
            raise ValueError(f"unknown number filter {op!r}; expected one of {NUMBER_OPS}")
        pred = comparisons[op]
    return F.coalesce(pred, F.lit(False))


def date_after(column: Column | str, day: dt.date) -> Column:
    """Calendar day of a wall-clock time strictly after ``day``; time of day is ignored."""
    return F.coalesce(F.to_date(_col(column)) > F.lit(day), F.lit(False))


def id_prefix(column: Column | str, prefix: str) -> Column:
    """An integer id whose decimal digits, without a sign, start with ``prefix``."""
    return F.coalesce(F.startswith(F.ltrim(_col(column).cast("string"), F.lit("-")), F.lit(prefix)), F.lit(False))


def any_of(predicates: Iterable[Column]) -> Column:
    """OR of two or more conditions on one column."""
    preds = list(predicates)
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def all_of(predicates: Iterable[Column]) -> Column:
    """AND of conditions across columns, as the review grid combines them."""
    preds = list(predicates)
    if not preds:
        return F.lit(True)
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out
