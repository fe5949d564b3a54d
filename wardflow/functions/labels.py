"""Display values of the worklist, as native column expressions (no Python per row)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.times import swiss_minute_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_day(d: Column) -> Column:
    return F.month(d) * 100 + F.dayofmonth(d)


def age_years(birth_date: Column | str, as_of: dt.date) -> Column:
    """Completed years on ``as_of``; NULL birth date gives NULL.

    Compares month*100+day, so a 29 February birthday counts on 1 March in other years.
    ``months_between`` would round such a birthday a day early.
    """
    b = _col(birth_date)
    ref = F.lit(as_of)
    return (F.year(ref) - F.year(b) - (_month_day(ref) < _month_day(b)).cast("int")).cast("int")


def measurement_label(value: Column | str, at: Column | str) -> Column:
    """``9 (11.05.2026 10:00)``: the value truncated toward zero, then the minute it was taken.

    A NULL value gives the empty string.
    """
    v, t = _col(value), _col(at)
    text = F.concat(v.cast("long").cast("string"), F.lit(" ("), swiss_minute_text(t), F.lit(")"))
    return F.when(v.isNull(), F.lit("")).otherwise(F.coalesce(text, F.lit("")))


def _or_question_mark(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit("?"))


def subject_label(last: Column | str, first: Column | str, case_no: Column | str) -> Column:
    """``Last, First (Fallnr. case)`` with ``?`` for each missing part; text is not trimmed."""
    return F.concat(
        _or_question_mark(last),
        F.lit(", "),
        _or_question_mark(first),
        F.lit(" (Fallnr. "),
        _or_question_mark(case_no),
        F.lit(")"),
    )
