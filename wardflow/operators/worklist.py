"""The overview (one wide row per stored patient) and the review worklist built on it.

The whole read path is one lazy plan: the per-patient reductions come out hash-partitioned on
``patient_id`` and the left joins that assemble them reuse that partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.labels import age_years, measurement_label
from wardflow.functions.times import iso_date_text, swiss_date_text
from wardflow.operators.latest import latest_coded, latest_measurement, latest_row
from wardflow.operators.lookups import decode
from wardflow.operators.ordering import with_position
from wardflow.presets import DECISION_EXCLUDED, DECISION_INCLUDED, DECISION_PENDING

ID = "patient_id"

OVERVIEW_COLUMNS = [
    "patient_id", "birth_date", "last_name", "first_name", "case_no", "bed_id", "unit", "status",
    "score", "score_at", "general_consent", "unit_consent", "age", "score_label",
    "admitted_at", "admitted_iso", "admitted_label",
]
WORKLIST_COLUMNS = OVERVIEW_COLUMNS + ["decision", "pos"]


@dataclass(frozen=True)
class StoredTables:
    """The stored tables and lookups the read path works on. ``readings`` holds all series in long
    form (series, patient_id, ts, code, value, src_seq)."""

    patients: DataFrame
    admissions: DataFrame
    readings: DataFrame
    units: DataFrame  # unit_id, label
    statuses: DataFrame  # status_id, label
    general_consent_codes: DataFrame  # text_id, label
    unit_consent_codes: DataFrame  # text_id, label

    def _series(self, name: str, value: F.Column) -> DataFrame:
        return self.readings.where(F.col("series") == name).select(ID, "ts", value, "src_seq")

    @property
    def general_consents(self) -> DataFrame:
        return self._series("general_consents", F.col("code").alias("text_id"))

    @property
    def unit_consents(self) -> DataFrame:
        return self._series("unit_consents", F.col("code").alias("text_id"))

    @property
    def scores(self) -> DataFrame:
        return self._series("scores", F.col("value"))


def latest_admission(admissions: DataFrame) -> DataFrame:
    """Each patient's newest admission; an undated one only when it is the only one.
    Stored keys (patient, admission second) make the choice unique."""
    return latest_row(admissions, "admitted_at", tiebreak="src_seq")


def decoded_admissions(admissions: DataFrame, units: DataFrame, statuses: DataFrame) -> DataFrame:
    """Admissions with unit and status labels; unknown or NULL codes give NULL labels."""
    a = decode(admissions, units, "unit_id", "unit")
    return decode(a, statuses, "status_id", "status")


def latest_score(scores: DataFrame) -> DataFrame:
    """patient_id, score (newest non-NULL value), score_at (newest time, whatever its value)."""
    return latest_measurement(scores, "ts", "value", "score", "score_at")


def latest_consent(consents: DataFrame, codes: DataFrame) -> DataFrame:
    """patient_id, ts, text_id, label of each patient's newest consent; a NULL code stays NULL."""
    newest = latest_coded(consents, "ts", "text_id")
    return decode(newest, codes, "text_id", "label").select(ID, "ts", "text_id", "label")


def latest_readings(readings: DataFrame) -> DataFrame:
    """The latest score and consent codes of each patient, all series in one aggregate: score (newest
    non-NULL value), score_at (newest time), general_code and unit_code (that of the newest row)."""
    at = lambda series: F.when(F.col("series") == series, F.col("ts"))
    return readings.groupBy(ID).agg(
        F.max_by("value", F.when(F.col("value").isNotNull(), at("scores"))).alias("score"),
        F.max(at("scores")).alias("score_at"),
        F.max_by("code", at("general_consents")).alias("general_code"),
        F.max_by("code", at("unit_consents")).alias("unit_code"),
    )


def overview(t: StoredTables, as_of: dt.date) -> DataFrame:
    """One row per stored patient with the 17 overview columns."""
    admissions = latest_admission(t.admissions).drop("src_seq")
    latest = t.patients.drop("src_seq").join(admissions, ID, "left").join(latest_readings(t.readings), ID, "left")
    names = ("units", "statuses", "general_consent_codes", "unit_consent_codes")
    return overview_rows(latest, {n: getattr(t, n) for n in names}, as_of)


def overview_rows(latest: DataFrame, lookups: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """The overview of patients whose latest values are known, with their codes decoded."""
    df = decoded_admissions(latest, lookups["units"], lookups["statuses"])
    df = decode(df, lookups["general_consent_codes"], "general_code", "general_consent", "text_id")
    df = decode(df, lookups["unit_consent_codes"], "unit_code", "unit_consent", "text_id")
    return df.select(
        ID, "birth_date", "last_name", "first_name", "case_no", "bed_id", "unit", "status",
        "score", "score_at", "general_consent", "unit_consent",
        age_years("birth_date", as_of).alias("age"),
        measurement_label("score", "score_at").alias("score_label"),
        "admitted_at",
        iso_date_text("admitted_at").alias("admitted_iso"),
        swiss_date_text("admitted_at").alias("admitted_label"),
    )


def attach_decisions(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each row's stored decision exactly as stored; NULL or no row gives pending ("").
    Decisions of patients not in ``df`` are ignored."""
    d = decisions.select(ID, F.col("decision").alias("__decision"))
    return df.join(d, ID, "left").withColumn("decision", F.coalesce("__decision", F.lit(DECISION_PENDING))).drop("__decision")


def severity_order() -> list:
    """Lowest score first, unscored last, then patient id."""
    return [F.col("score").asc_nulls_last(), F.col(ID).asc()]


def worklist(overview_df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Overview plus decision and ``pos``, the position most severe first."""
    return with_position(attach_decisions(overview_df, decisions), severity_order(), "pos").select(*WORKLIST_COLUMNS)


def bucket() -> F.Column:
    """'pending', 'included', 'excluded' on exact decision text; NULL for any other value."""
    d = F.col("decision")
    return (
        F.when(d == DECISION_PENDING, F.lit("pending"))
        .when(d == DECISION_INCLUDED, F.lit("included"))
        .when(d == DECISION_EXCLUDED, F.lit("excluded"))
    )


def with_bucket(wl: DataFrame) -> DataFrame:
    return wl.withColumn("bucket", bucket())


def decision_counts(wl: DataFrame) -> DataFrame:
    """One row: pending, included, excluded. Rows in no list count nowhere; empty lists give 0."""
    b = bucket()
    return wl.agg(
        F.count_if(b == "pending").cast("long").alias("pending"),
        F.count_if(b == "included").cast("long").alias("included"),
        F.count_if(b == "excluded").cast("long").alias("excluded"),
    )


def decided_view(wl: DataFrame) -> DataFrame:
    """The decided lists narrowed to id, case number, names and decision."""
    return with_bucket(wl).where(F.col("bucket").isin("included", "excluded")).select(
        ID, "case_no", "last_name", "first_name", "decision", "bucket"
    )


def roster(overview_df: DataFrame) -> DataFrame:
    """Every overview id with the overview's row count on each row. The ids are kept before they are
    counted, so the overview is computed once."""
    ids = overview_df.select(ID).checkpoint()
    return ids.select(ID, F.lit(ids.count()).cast("long").alias("n_patients"))
