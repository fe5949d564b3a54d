"""Column expressions on odd inputs, under a session zone with daylight-saving time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.functions.filters import date_after, id_prefix, number_filter, text_filter
from wardflow.functions.labels import age_years, measurement_label, subject_label
from wardflow.functions.times import cut_to_second, iso_date_text, parse_offset_timestamp, swiss_date_text


@pytest.fixture
def zurich(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def test_cut_to_second_keeps_wall_clock_in_a_dst_gap(zurich):
    df = zurich.sql("SELECT TIMESTAMP_NTZ'2026-03-29 02:30:00.7' AS t, CAST(NULL AS TIMESTAMP_NTZ) AS n")
    r = df.select(cut_to_second("t").alias("t"), cut_to_second("n").alias("n")).first()
    assert r.t == dt.datetime(2026, 3, 29, 2, 30, 0)
    assert r.n is None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-05-02 10:00:00.1234567 +02:00", dt.datetime(2026, 5, 2, 10, 0, 0)),
        ("2026-05-02T10:00:00", dt.datetime(2026, 5, 2, 10, 0, 0)),
        ("  2026-05-02 10:00:05 -05:00  ", dt.datetime(2026, 5, 2, 10, 0, 5)),
        ("2026-03-29 02:30:00.5 +01:00", dt.datetime(2026, 3, 29, 2, 30, 0)),
        ("2026-05-02 10:00:00.1234567890 +02:00", None),
        ("31.02.2026 25:61", None),
        ("2026-02-31 10:00:00", None),
        ("2026-05-02 24:00:00", None),
        ("junk", None),
        ("", None),
        ("n/a", None),
        (None, None),
    ],
)
def test_parse_offset_timestamp(zurich, text, expected):
    df = zurich.createDataFrame([(text,)], "t string")
    assert df.select(parse_offset_timestamp("t")).first()[0] == expected


def test_age_counts_29_february_on_1_march(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),), (None,)], "b date")
    assert [r[0] for r in df.select(age_years("b", dt.date(2023, 2, 28))).collect()] == [22, None]
    assert df.select(age_years("b", dt.date(2023, 3, 1))).first()[0] == 23


def test_measurement_label_truncates_and_drops_seconds(zurich):
    rows = [(7.5, dt.datetime(2026, 3, 29, 2, 30, 59)), (None, dt.datetime(2026, 5, 1)), (9.99, dt.datetime(2026, 5, 11, 10, 0))]
    df = zurich.createDataFrame(rows, "v double, t timestamp_ntz")
    got = [r[0] for r in df.select(measurement_label("v", "t")).collect()]
    assert got == ["7 (29.03.2026 02:30)", "", "9 (11.05.2026 10:00)"]


def test_date_texts_use_the_wall_clock(zurich):
    df = zurich.createDataFrame([(dt.datetime(2026, 3, 29, 2, 30),), (None,)], "t timestamp_ntz")
    rows = df.select(iso_date_text("t"), swiss_date_text("t")).collect()
    assert [tuple(r) for r in rows] == [("2026-03-29", "29.03.2026"), (None, None)]


def test_subject_label_keeps_empty_text(spark):
    df = spark.createDataFrame([("", None, " C-1 ")], "l string, f string, c string")
    assert df.select(subject_label("l", "f", "c")).first()[0] == ",  ? (Fallnr.  C-1 )".replace(",  ?", ", ?")


def test_text_filters_ignore_case_but_not_normalization(spark):
    # made-up names: precomposed and decomposed umlaut
    df = spark.createDataFrame([("Brünner",), ("BRUN",), ("Brün",), (None,)], "n string")
    starts = [r[0] for r in df.where(text_filter("n", "starts_with", "bru", null_as_empty=False)).collect()]
    assert starts == ["BRUN", "Brün"]
    contains = [r[0] for r in df.where(text_filter("n", "contains", "ÜN")).collect()]
    assert contains == ["Brünner"]
    assert df.where(text_filter("n", "blank")).count() == 1


def test_number_and_date_filters(spark):
    df = spark.createDataFrame(
        [(40, dt.datetime(2026, 5, 15, 23, 59, 59)), (41, dt.datetime(2026, 5, 16)), (70, None), (None, None)],
        "age int, t timestamp_ntz",
    )
    assert [r.age for r in df.where(number_filter("age", "in_range", 40, 70)).collect()] == [41]
    assert [r.age for r in df.where(date_after("t", dt.date(2026, 5, 15))).collect()] == [41]
    ids = spark.createDataFrame([(10000123,), (1000012,), (2000012,)], "id long")
    assert [r.id for r in ids.where(id_prefix("id", "1000012")).collect()] == [10000123, 1000012]
