"""Cohort selection: eligibility criteria as id sets, their intersection and sizes.

Every criterion is a one-column DataFrame of distinct, non-NULL patient ids. ``distinct`` plans
as a hash aggregate with a map-side partial step, so a patient holding a large share of the
rows is collapsed to one row per map task before the shuffle. The cohort is never collected:
downstream steps semi-join against it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.times import cut_to_second, ntz_literal
from wardflow.presets import CohortRules

ID = "patient_id"


def _ids(df: DataFrame, predicate) -> DataFrame:
    return df.where(predicate & F.col(ID).isNotNull()).select(ID).distinct()


def criterion_since(stays: DataFrame, since: dt.datetime) -> DataFrame:
    """Patients with any admission at or after ``since``."""
    return _ids(stays, F.col("admitted_at") >= ntz_literal(since))


def criterion_in_units(stays: DataFrame, units: Sequence[int]) -> DataFrame:
    """Patients with any admission in one of ``units``."""
    return _ids(stays, F.col("unit_id").isin(list(units)))


def criterion_has_code(signals: DataFrame, parameter: int, codes: Sequence[int]) -> DataFrame:
    """Patients who ever had ``parameter`` coded with one of ``codes``; later rows never undo it."""
    return _ids(signals, (F.col("parameter_id") == parameter) & F.col("text_id").isin(list(codes)))


def criterion_any_code(signals: DataFrame, codes_by_parameter: Mapping[int, Sequence[int]]) -> DataFrame:
    """Patients matching any of several (parameter, codes) pairs, e.g. any form of consent."""
    pred = reduce(
        lambda a, b: a | b,
        [(F.col("parameter_id") == p) & F.col("text_id").isin(list(c)) for p, c in codes_by_parameter.items()],
    )
    return _ids(signals, pred)


def intersect_criteria(criteria: Sequence[DataFrame]) -> DataFrame:
    """Patients in every criterion. Each criterion is tested on its own rows, so date and unit
    may match different admissions. No criteria gives an empty cohort."""
    if not criteria:
        return SparkSession.active().createDataFrame([], f"{ID} long")
    return reduce(lambda a, b: a.join(b, ID, "left_semi"), criteria)


def cohort_criteria(stays: DataFrame, signals: DataFrame, rules: CohortRules) -> dict[str, DataFrame]:
    """The three named criteria of a preset."""
    return {
        "since": criterion_since(stays, rules.since),
        "in_units": criterion_in_units(stays, rules.units),
        "has_code": criterion_has_code(signals, rules.diagnosis_parameter, rules.diagnosis_codes),
    }


def select_cohort(stays: DataFrame, signals: DataFrame, rules: CohortRules) -> DataFrame:
    """The cohort of a preset: one row per eligible patient id."""
    c = cohort_criteria(stays, signals, rules)
    return intersect_criteria([c["since"], c["in_units"], c["has_code"]])


#: Parts into which the rows of each patient are dealt for a join with the cohort.
SPREAD = 32


def spread_over_time(rows: DataFrame, cohort: DataFrame, ts: str = "ts", how: str = "left_semi") -> DataFrame:
    """Join of a time series with the cohort (``how``: a semi join, or an inner join that adds
    the cohort's other columns) that deals each patient's rows over ``SPREAD``
    parts by their second, so that a long-stay patient is never gathered in one task. Rows keep
    the column ``spread``, which is the same for all rows of a (patient, second)."""
    members = cohort.select("*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    second = F.pmod(F.xxhash64(cut_to_second(ts)), F.lit(SPREAD)).cast("int")
    return rows.withColumn("spread", second).join(members, [ID, "spread"], how)


def restrict_to_cohort(df: DataFrame, cohort: DataFrame | None, key: str = ID) -> DataFrame:
    """Semi join: rows whose ``key`` is a cohort member. ``None`` means no restriction;
    an empty cohort gives no rows. Rows with a NULL key never qualify."""
    if cohort is None:
        return df
    members = cohort.withColumnRenamed(ID, key) if key != ID else cohort
    return df.join(members, key, "left_semi").select(*df.columns)


def criterion_sizes(named: Mapping[str, DataFrame], every: str = "cohort") -> DataFrame:
    """One row per named set of ids with its size, and one for the ids that are in every set, called
    ``every``; an empty set gives 0, never a missing row.

    ``named`` holds the matching rows of each criterion, repeats included. Each task marks their ids
    in bitmaps of 32,768 ids, which are all that is shuffled; ids should therefore lie close together,
    as running numbers do.
    """
    tagged = reduce(DataFrame.unionByName, [df.select(F.lit(n).alias("criterion"), ID) for n, df in named.items()])
    part = F.bitmap_bucket_number(ID).alias("part")
    sets = tagged.groupBy("criterion", part).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(ID))).alias("ids"))
    shared = sets.groupBy("part").agg(F.bitmap_and_agg(F.col("ids")).alias("ids"), F.count(F.lit(1)).alias("sets"))
    sizes = sets.select("criterion", "ids").unionByName(shared.where(F.col("sets") == len(named)).select(F.lit(every).alias("criterion"), "ids"))
    counted = sizes.groupBy("criterion").agg(F.sum(F.bitmap_count("ids")).alias("patients"))
    names = SparkSession.active().createDataFrame([(n,) for n in (*named, every)], "criterion string")
    return names.join(counted, "criterion", "left").fillna(0, ["patients"])


def approx_criterion_sizes(named: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++) for monitoring very large sources.

    ``named`` holds the filtered, not yet de-duplicated rows of each criterion, so no
    shuffle of ids is needed: each task merges a fixed-size sketch. Repeats cannot inflate
    a sketch, and an empty input gives exactly 0.
    """
    parts = [
        s.agg(F.approx_count_distinct(F.col(ID), rsd).cast("double").alias("patients")).select(
            F.lit(name).alias("criterion"), "patients"
        )
        for name, s in named.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def criterion_rows(stays: DataFrame, signals: DataFrame, rules: CohortRules) -> dict[str, DataFrame]:
    """The matching rows of each criterion before de-duplication (input of the sketches)."""
    return {
        "since": stays.where((F.col("admitted_at") >= ntz_literal(rules.since)) & F.col(ID).isNotNull()).select(ID),
        "in_units": stays.where(F.col("unit_id").isin(list(rules.units)) & F.col(ID).isNotNull()).select(ID),
        "has_code": signals.where(
            (F.col("parameter_id") == rules.diagnosis_parameter)
            & F.col("text_id").isin(list(rules.diagnosis_codes))
            & F.col(ID).isNotNull()
        ).select(ID),
    }
