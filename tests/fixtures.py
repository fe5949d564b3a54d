"""Hand-made extracts for small worked examples. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.tables import (
    CARE_UNITS,
    CODE_TEXTS,
    PATIENT_STAYS,
    REGISTRY_DECISIONS,
    SIGNALS,
    Sources,
)


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def day(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


# src_seq, patient_id, birth_date, last_name, first_name, case_no, admitted_at, unit_id, bed_id, status_id
STAYS_A = [
    (1, 1, "1980-06-15", "Adler", "Alex", "C-100", "2026-04-01 08:00:00", 1, 10, 7),
    (2, 1, "1980-06-15", "Adler", "Alex", "C-101", "2026-05-10 09:00:00", 46, 11, 2),
    (3, 1, "1980-06-15", "Adler-Roth", "Alex", "C-101", "2026-05-10 09:00:00", 46, 12, 4),
    (4, 2, "1990-06-16", "Brun", None, "C-200", "2026-05-01 00:00:00", 1, 20, 2),
    (5, 3, None, None, "Chris", None, "2026-05-20 12:00:00", 1, None, None),
    (6, 4, "2000-02-29", "Dorn", "Dana", "C-400", "2026-04-30 23:59:59", 1, 40, 2),
    (7, 5, "1970-01-01", "Egli", "Eli", "C-500", "2026-05-05 10:00:00", 99, 50, 2),
    (8, 6, "1960-12-31", "Frei", "Fran", "C-600", "2026-05-06 10:00:00", 46, 60, 2),
]

# src_seq, patient_id, parameter_id, ts, text_id, value
SIGNALS_A = [
    (1, 1, 25671, "2026-05-01 06:00:00", 1, None),
    (2, 2, 25671, "2026-05-01 06:00:00", 1, None),
    (3, 3, 25671, "2026-05-01 06:00:00", 1, None),
    (4, 4, 25671, "2026-05-01 06:00:00", 1, None),
    (5, 5, 25671, "2026-05-01 06:00:00", 1, None),
    (6, 6, 25671, "2026-05-01 06:00:00", 2, None),
    (7, 1, 13736, "2026-05-10 10:00:00", None, "14"),
    (8, 1, 13736, "2026-05-11 10:00:00.200", None, "9"),
    (9, 1, 13736, "2026-05-11 10:00:00.700", None, "5"),
    (10, 2, 13736, "2026-05-02 08:00:00", None, "7.5"),
    (11, 2, 13736, "2026-05-03 08:30:00", None, None),
    (12, 4, 13736, "2026-05-12 08:00:00", None, "3"),
    (13, 1, 10480, "2026-05-10 11:00:00", 1, None),
    (14, 1, 10480, "2026-05-12 11:00:00", 2, None),
    (15, 2, 10480, "2026-05-02 09:00:00", 1, None),
    (16, 2, 10480, "2026-05-04 09:00:00", None, None),
    (17, 1, 25583, "2026-05-10 11:05:00", 4, None),
]

UNITS_A = [(1, "Unit A"), (46, "Unit B"), (46, "Unit B"), (99, "Ward X")]
TEXTS_A = [(10480, 1, "granted"), (10480, 2, "refused"), (25583, 2, "oral"), (25583, 4, "written")]
DECISIONS_A = [(1, "Ja"), (2, None)]


def stays_df(spark: SparkSession, rows) -> DataFrame:
    data = [
        (s, p, day(b), ln, fn, c, ts(a), u, bed, st, None) for (s, p, b, ln, fn, c, a, u, bed, st) in rows
    ]
    return spark.createDataFrame(data, PATIENT_STAYS)


def signals_df(spark: SparkSession, rows) -> DataFrame:
    data = [
        (s, p, ts(t), par, tx, None if v is None else Decimal(v)) for (s, p, par, t, tx, v) in rows
    ]
    return spark.createDataFrame(data, SIGNALS)


def fixture_a(spark: SparkSession) -> Sources:
    return Sources(
        stays=stays_df(spark, STAYS_A),
        signals=signals_df(spark, SIGNALS_A),
        units=spark.createDataFrame(UNITS_A, CARE_UNITS),
        texts=spark.createDataFrame(TEXTS_A, CODE_TEXTS),
        decisions=spark.createDataFrame(DECISIONS_A, REGISTRY_DECISIONS),
    )
