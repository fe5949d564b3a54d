"""Syncs by order of arrival, the live worklist, the orphan report and erasure on the hand-made
example. All rows are made up for the tests."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from tests.fixtures import SIGNALS_A, STAYS_A, fixture_a, signals_df, stays_df
from wardflow.operators import patient_state as P
from wardflow.operators import worklist as W
from wardflow.plans import arrivals as A
from wardflow.plans import registry as R
from wardflow.plans import sync as S
from wardflow.presets import TBI_SCREENING
from wardflow.sources.store import Store, work_root

PRESET = dataclasses.replace(TBI_SCREENING, as_of=dt.date(2026, 6, 15))
# Late, repeated and empty readings: an empty score that is corrected later within its second, a
# score older than all others, and a consent without a time.
LATER = [
    (18, 1, 13736, "2026-05-12 10:00:00.100", None, None),
    (19, 1, 13736, "2026-05-12 10:00:00.900", None, "15"),
    (20, 1, 13736, "2026-05-02 10:00:00", None, "3"),
    (21, 3, 13736, "2026-05-21 10:00:00", None, "6"),
    (21, 3, 13736, "2026-05-21 10:00:00", None, "6"),
    (22, 3, 10480, None, 2, None),
    (23, 3, 10480, "2026-05-21 10:00:00", 77, None),
]


@pytest.fixture
def store(spark) -> Store:
    return Store(spark, f"{work_root(spark)}/wardflow-tests/{uuid.uuid4().hex}", buckets=4)


@pytest.fixture(scope="module")
def src(spark):
    return fixture_a(spark).with_(signals=signals_df(spark, SIGNALS_A + LATER))


def until(src, n):
    return src.with_(stays=src.stays.where(F.col("src_seq") <= n), signals=src.signals.where(F.col("src_seq") <= n))


def rows(df):
    return sorted(map(str, df.collect()))


def stored(store):
    return {e: rows(store.read(e, S.entity_schema(e, PRESET))) for e in S.entities_of(PRESET)}


def first_load(spark, src):
    t = S.first_load(spark, src, PRESET)
    return {e: rows(getattr(t, e).select(*S.entity_schema(e, PRESET).fieldNames())) for e in S.entities_of(PRESET)}


def test_arrival_passes_lose_no_late_row(spark, store, src):
    S.setup_lookups(spark, store, src, PRESET)
    for n in (2, 8, 19, 23):
        A.arrival_pass(spark, store, until(src, n), PRESET)
    assert stored(store) == first_load(spark, src)
    full = S._stored_orphans(store.read("admissions", S.ADMISSIONS), {s.name: store.read(s.name, S.series_schema(s)) for s in PRESET.series},
                             S.read_lookups(store, PRESET), PRESET.series)
    assert rows(store.read("orphans", S.ORPHANS)) == rows(full) != []
    last = store.last_commit()
    A.arrival_pass(spark, store, src, PRESET)
    assert store.last_commit() == last


def test_a_newly_labelled_code_leaves_the_orphan_report(spark, store, src):
    S.setup_lookups(spark, store, src, PRESET)
    S.sync_pass(spark, store, src, PRESET)
    assert [r.code for r in store.read("orphans", S.ORPHANS).collect()] == [77]
    S.refresh_stored_lookup(store, "general_consent_codes", spark.createDataFrame([(77, "later")], "text_id long, label string"))
    read, seen = Store.read, []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "read", lambda self, name, *a, **k: seen.append(name) or read(self, name, *a, **k))
        S.update_orphans(store, PRESET, S.read_lookups(store, PRESET))
    assert store.read("orphans", S.ORPHANS).count() == 0
    assert not {s.name for s in PRESET.series} & set(seen)  # no stored history


@pytest.mark.parametrize("cuts", [(23,), (1, 5, 9, 17, 18, 19, 20, 23)])
def test_live_worklist_equals_the_stored_one(spark, store, src, cuts):
    S.setup_lookups(spark, store, src, PRESET)
    low = 0
    for n in cuts:
        new = until(src, n)
        new = new.with_(stays=new.stays.where(F.col("src_seq") > low), signals=new.signals.where(F.col("src_seq") > low))
        A.update_worklist(store, new, PRESET)
        low = n
    want = W.worklist(W.overview(S.first_load(spark, src, PRESET), PRESET.as_of), src.decisions)
    got = A.live_worklist(store, src.decisions, PRESET)
    assert got.columns == want.columns and rows(got) == rows(want)
    assert rows(A.live_counts(store, src.decisions)) == rows(W.decision_counts(want))
    # a batch leaves nothing behind but states and ranks, and so can read nothing else
    assert set(store.tables()) == {"patient_state", "ranks", *S.lookup_names(PRESET)}


def test_ranks_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(P, "BLOCK", 50)
    rnd = random.Random(3)
    people = [(i, rnd.choice([None, 3.0, 3.0, 8.0, 15.0])) for i in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(people, "patient_id long, score double")
    states = df.select("patient_id", F.struct(F.col("score").alias("value")).alias("score"), *(F.lit(True).alias(c) for c in ("since", "in_units", "has_code")))
    got = {r.patient_id: r.pos for r in P.with_rank(df, P.rank_cells(states, F.col("patient_id") % 3)).collect()}
    order = sorted(people, key=lambda p: (p[1] is None, p[1] or 0, p[0]))
    assert got == {p: i for i, (p, _) in enumerate(order, 1)}


def test_one_changed_admission_rewrites_one_bucket(spark, store, src):
    S.setup_lookups(spark, store, src, PRESET)
    S.sync_pass(spark, store, src, PRESET)
    live = store._folders("admissions", store._table("admissions"))
    S.sync_pass(spark, store, src, PRESET)
    assert store._folders("admissions", store._table("admissions")) == live
    moved = (9, 1, "1980-06-15", "Adler", "Alex", "C-101", "2026-05-10 09:00:00", 46, 99, 4)  # another bed
    S.sync_pass(spark, store, src.with_(stays=stays_df(spark, [*STAYS_A, moved])), PRESET, entities=("admissions",))
    new = [p for v, p in store._table("admissions")["live"].items() if not any(v in f for f in live)]
    assert new == [None] and len(store._names("admissions", list(store._table("admissions")["live"])[-1])) == 2  # a bucket and _SUCCESS
    assert store.read("admissions", S.ADMISSIONS).where("bed_id = 99").count() == 1


def test_erased_patients_stay_away(spark, store, src):
    S.setup_lookups(spark, store, src, PRESET)
    S.sync_pass(spark, store, src, PRESET)
    A.update_worklist(store, src, PRESET)
    assert [r.patient_id for r in R.refusing_patients(store, 2).collect()] == [1]
    removed, left = R.erase_patients(store, R.refusing_patients(store, 2))
    assert removed["patients"] == 1 and removed["admissions"] == 2 and left == []
    S.sync_pass(spark, store, src, PRESET)
    A.arrival_pass(spark, store, src, PRESET)
    A.update_worklist(store, src, PRESET)
    for name in store.tables():
        if name != S.ERASED and "patient_id" in store.columns(name):
            assert spark.read.parquet(f"{store.root}/{name}").where("patient_id = 1").count() == 0, name
    assert sorted(r.pos for r in A.live_worklist(store, src.decisions, PRESET).collect()) == [1, 2]


def test_released_admissions_do_not_overwrite_later_ones(spark, store, src):
    extra = (0, 1, "1980-06-15", "Adler", "Alex", "old", "2026-05-10 09:00:00", 77, 13, 2)
    S.setup_lookups(spark, store, src, PRESET)
    S.sync_pass(spark, store, src.with_(stays=stays_df(spark, [extra, STAYS_A[0], *STAYS_A[3:]])), PRESET, entities=("admissions",), on_orphan="quarantine")
    S.store_admissions(store, src.stays.where("patient_id = 1"), S.read_lookups(store, PRESET))
    S.refresh_stored_lookup(store, "units", spark.createDataFrame([(77, None)], "unit_id long, label string"))
    before = rows(store.read("admissions", S.ADMISSIONS))
    assert [r.released for r in R.release_quarantined(store, PRESET).collect()] == [True]
    assert rows(store.read("admissions", S.ADMISSIONS)) == before
    assert R.release_quarantined(store, PRESET).count() == 0


def test_an_update_turns_the_last_export_into_the_new_one(spark, store):
    schema = "subject string, age int, seconds_in long, score double"
    old = [("a", 40, 0, 3.0), ("a", 40, 9, None), ("b", None, None, None), ("c", 50, 0, 8.0)]
    new = [("a", 40, 0, 3.0), ("a", 40, 9, 5.0), ("b", None, None, None), ("d", 60, 0, None)]
    assert R.publish_export(store, spark.createDataFrame(old, schema)).count() == 4
    update = {tuple(r) for r in R.publish_export(store, spark.createDataFrame(new, schema)).collect()}
    assert update == {("change", "a", 9, 40, 5.0), ("remove", "c", 0, None, None), ("add", "d", 0, 60, None)}
