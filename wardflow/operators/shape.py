"""Shaping warehouse extracts into stored form: series cut from the EAV fact table,
admissions and demographics cut from the patient dimension, and type conformance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.times import cut_to_second, parse_offset_timestamp
from wardflow.presets import SeriesSpec


def plain_number(c: Column | str) -> Column:
    """A warehouse decimal as a plain double; NaN becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def series_rows(signals: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Raw rows of one series (its parameter only), columns unchanged."""
    return signals.where(F.col("parameter_id") == spec.parameter)


def stored_series_form(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """patient_id, ts cut to whole seconds, the series value, src_seq."""
    value = F.col("text_id") if spec.kind == "code" else plain_number("value").alias("value")
    return rows.select("patient_id", cut_to_second("ts").alias("ts"), value, "src_seq")


def split_signals(signals: DataFrame, specs: Sequence[SeriesSpec], *more: str) -> DataFrame:
    """Long form of several series in one pass over the fact table: series, src_seq,
    patient_id, ts (cut), code (coded series) and value (numeric series), then ``more`` columns
    as they are."""
    by_param = {s.parameter: s for s in specs}
    series_name = reduce(
        lambda acc, s: acc.when(F.col("parameter_id") == s.parameter, F.lit(s.name)),
        specs[1:],
        F.when(F.col("parameter_id") == specs[0].parameter, F.lit(specs[0].name)),
    )
    coded = [p for p, s in by_param.items() if s.kind == "code"]
    numeric = [p for p, s in by_param.items() if s.kind == "number"]
    return signals.where(F.col("parameter_id").isin(list(by_param))).select(
        series_name.alias("series"),
        "src_seq",
        "patient_id",
        cut_to_second("ts").alias("ts"),
        F.when(F.col("parameter_id").isin(coded), F.col("text_id")).alias("code"),
        F.when(F.col("parameter_id").isin(numeric), plain_number("value")).alias("value"),
        *more,
    )


def admission_rows(stays: DataFrame) -> DataFrame:
    """Admission columns of the patient dimension, time cut to seconds and the location time
    parsed from its raw text."""
    return stays.select(
        "patient_id",
        cut_to_second("admitted_at").alias("admitted_at"),
        "case_no",
        "unit_id",
        "bed_id",
        "status_id",
        parse_offset_timestamp("located_at").alias("located_at"),
        "src_seq",
    )


def demographic_rows(stays: DataFrame) -> DataFrame:
    """Demographic columns of the patient dimension."""
    return stays.select("patient_id", "birth_date", "last_name", "first_name", "src_seq")


def conform(df: DataFrame, schema: T.StructType, *, strict: bool = False) -> DataFrame:
    """Keep the declared columns in declared order and types. Extra columns are dropped;
    missing ones become NULL, or an error when ``strict``. Values that do not fit their type,
    such as text that is no time, become NULL."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        elif strict:
            raise ValueError(f"column {f.name!r} is missing")
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
