"""A first load and its worklist on a small hand-made example, row by row."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import fixture_a
from wardflow.operators import worklist as W
from wardflow.operators.cohort import cohort_criteria, select_cohort
from wardflow.plans import sync as S
from wardflow.presets import TBI_SCREENING

PRESET = dataclasses.replace(TBI_SCREENING, as_of=dt.date(2026, 6, 15))


def test_each_criterion_and_the_cohort(spark):
    src = fixture_a(spark)
    crit = cohort_criteria(src.stays, src.signals, PRESET.cohort)
    # patient 4 fails on date, 5 on unit and 6 on diagnosis
    assert {r[0] for r in crit["since"].collect()} == {1, 2, 3, 5, 6}
    assert {r[0] for r in crit["in_units"].collect()} == {1, 2, 3, 4, 6}
    assert {r[0] for r in crit["has_code"].collect()} == {1, 2, 3, 4, 5}
    assert sorted(r[0] for r in select_cohort(src.stays, src.signals, PRESET.cohort).collect()) == [1, 2, 3]


def test_first_load_contents(spark):
    t = S.first_load(spark, fixture_a(spark), PRESET)
    assert t.patients.count() == 3
    assert t.admissions.count() == 4
    assert t.general_consents.count() == 4
    assert t.unit_consents.count() == 1
    scores = {(r.patient_id, r.ts): (r.value, r.src_seq) for r in t.scores.collect()}
    # two readings within one second: the first arrival wins
    assert scores[(1, dt.datetime(2026, 5, 11, 10, 0, 0))] == (9.0, 8)
    assert len(scores) == 4
    first = t.patients.where(F.col("patient_id") == 1).first()
    assert (first.last_name, first.src_seq) == ("Adler", 1)


def test_worklist_rows_in_order(spark):
    src = fixture_a(spark)
    ov = W.overview(S.first_load(spark, src, PRESET), PRESET.as_of)
    rows = sorted(W.worklist(ov, src.decisions).collect(), key=lambda r: r.pos)
    got = [
        (r.patient_id, r.last_name, r.case_no, r.bed_id, r.unit, r.status, r.general_consent, r.unit_consent,
         r.score, r.age, r.score_label, r.admitted_label, r.decision, r.pos)
        for r in rows
    ]
    assert got == [
        (2, "Brun", "C-200", 20, "Unit A", "Aufnahme", None, None, 7.5, 35, "7 (03.05.2026 08:30)", "01.05.2026", "", 1),
        (1, "Adler", "C-101", 12, "Unit B", "Anaesthesie", "refused", "written", 9.0, 46, "9 (11.05.2026 10:00)",
         "10.05.2026", "Ja", 2),
        (3, None, None, None, "Unit A", None, None, None, None, None, "", "20.05.2026", "", 3),
    ]
    counts = W.decision_counts(W.attach_decisions(ov, src.decisions)).first()
    assert (counts.pending, counts.included, counts.excluded) == (2, 1, 0)


def test_subject_labels_with_missing_parts(spark):
    from wardflow.functions.labels import subject_label
    from wardflow.operators.ordering import with_position

    src = fixture_a(spark)
    ov = W.overview(S.first_load(spark, src, PRESET), PRESET.as_of)
    labelled = ov.select("patient_id", "last_name", "first_name",
                         subject_label("last_name", "first_name", "case_no").alias("label"))
    order = [F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last(), F.col("patient_id")]
    rows = sorted(with_position(labelled, order).collect(), key=lambda r: r.pos)
    assert [r.label for r in rows] == [
        "Adler, Alex (Fallnr. C-101)",
        "Brun, ? (Fallnr. C-200)",
        "?, Chris (Fallnr. ?)",
    ]
