"""Replication passes on the hand-made example: merge rules, cursors, replays and orphans."""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.fixtures import SIGNALS_A, fixture_a, signals_df, ts
from wardflow.plans import sync as S
from wardflow.presets import TBI_SCREENING
from wardflow.sources.store import Store, work_root

PRESET = dataclasses.replace(TBI_SCREENING, as_of=dt.date(2026, 6, 15))


def new_store(spark) -> Store:
    return Store(spark, f"{work_root(spark)}/wardflow-tests/{uuid.uuid4().hex}")


def first_pass(spark, src, **kw):
    store = new_store(spark)
    S.setup_lookups(spark, store, src, PRESET)
    return store, {r.entity: r for r in S.sync_pass(spark, store, src, PRESET, **kw)}


def test_first_pass_counts_and_cursors(spark):
    store, res = first_pass(spark, fixture_a(spark))
    assert {e: (r.fetched, r.written) for e, r in res.items()} == {
        "patients": (5, 3), "admissions": (5, 4), "general_consents": (4, 4),
        "unit_consents": (1, 1), "scores": (5, 4),
    }
    # the cursor keeps the fraction of the newest fetched time
    assert res["scores"].synced_to == ts("2026-05-11 10:00:00.700")
    assert S.read_cursors(store)["scores"] == ts("2026-05-11 10:00:00.700")


def test_second_pass_reads_from_cursor_minus_overlap(spark):
    src = fixture_a(spark)
    store, _ = first_pass(spark, src)
    late = [
        (18, 1, 13736, "2026-05-11 09:50:00", None, "13"),  # exactly at the cutoff: not fetched
        (19, 1, 13736, "2026-05-11 09:55:00", None, "12"),  # late but within the overlap
        (20, 3, 13736, "2026-05-11 10:30:00", None, "15"),
    ]
    src2 = src.with_(signals=signals_df(spark, SIGNALS_A + late))
    res = {r.entity: r for r in S.sync_pass(spark, store, src2, PRESET, entities=("scores",))}
    assert res["scores"].fetched == 4  # rows 8, 9, 19 and 20
    assert res["scores"].written == 2
    assert res["scores"].synced_to == ts("2026-05-11 10:30:00")
    # a third pass changes nothing
    res3 = {r.entity: r for r in S.sync_pass(spark, store, src2, PRESET, entities=("scores",))}
    assert res3["scores"].written == 0
    assert store.count("scores", S.NUMBER_SERIES) == 6
    latest = store.read("scores", S.NUMBER_SERIES).where(F.col("patient_id") == 1).orderBy(F.desc("ts")).first()
    assert latest.value == 9.0


def test_replay_without_cursors_changes_nothing(spark):
    src = fixture_a(spark)
    store, first = first_pass(spark, src, write_cursors=False)
    again = {r.entity: r for r in S.sync_pass(spark, store, src, PRESET)}
    assert {e: r.written for e, r in again.items()} == dict.fromkeys(first, 0) | {"admissions": first["admissions"].written}
    assert store.count("admissions", S.ADMISSIONS) == first["admissions"].written


def test_undated_admission_is_not_added_twice(spark):
    src = fixture_a(spark)
    stays = src.stays.withColumn("admitted_at", F.when(F.col("src_seq") == 5, None).otherwise(F.col("admitted_at")))
    # patient 3 then fails the date criterion; keep it in the cohort through another dated row
    extra = src.stays.where(F.col("src_seq") == 5).withColumn("src_seq", F.lit(50).cast("long"))
    src = src.with_(stays=stays.unionByName(extra))
    store, first = first_pass(spark, src, entities=("admissions",))
    again = S.sync_pass(spark, store, src, PRESET, entities=("admissions",))
    assert again[0].written == first["admissions"].written == store.count("admissions", S.ADMISSIONS)


def test_empty_cohort_writes_nothing(spark):
    src = fixture_a(spark)
    src = src.with_(signals=src.signals.where(F.col("parameter_id") != 25671))
    store, res = first_pass(spark, src)
    assert all(r.fetched == 0 and r.written == 0 for r in res.values())
    assert not store.exists("patients") and not store.exists("scores")


def test_orphan_modes(spark):
    from tests.fixtures import STAYS_A, stays_df

    # a made-up later admission of patient 1 in an unlisted unit
    extra = (9, 1, "1980-06-15", "Adler", "Alex", "C-102", "2026-05-12 09:00:00", 77, 13, 2)
    src = fixture_a(spark).with_(stays=stays_df(spark, STAYS_A + [extra]))
    with pytest.raises(ValueError):
        first_pass(spark, src, entities=("admissions",), on_orphan="error")
    store, res = first_pass(spark, src, entities=("admissions",), on_orphan="quarantine")
    assert res["admissions"].written == 4
    q = store.read("admissions_quarantine", S.QUARANTINE).collect()
    assert [(r.patient_id, r.unit_id, r.reason) for r in q] == [(1, 77, "unlabelled unit")]
    store, res = first_pass(spark, src, entities=("admissions",), on_orphan="keep")
    assert res["admissions"].written == 5
    report = store.read("orphans", S.ORPHANS).collect()
    assert [(r.entity, r.patient_id, r.ref, r.code) for r in report] == [("admissions", 1, "unit_id", 77)]


def test_empty_fetch_leaves_cursor_and_never_moves_back(spark):
    src = fixture_a(spark)
    store, _ = first_pass(spark, src, entities=("scores",))
    before = S.read_cursors(store)["scores"]
    # no new rows: nothing after the cutoff except the overlap rows, which are already stored
    S.sync_pass(spark, store, src.with_(signals=src.signals.where(F.col("ts") < ts("2026-05-01 00:00:00"))), PRESET,
                entities=("scores",))
    assert S.read_cursors(store)["scores"] == before


def test_newcomers_get_their_whole_history(spark):
    src = fixture_a(spark)
    # pass 1 without patient 2's diagnosis: patient 2 is not yet in the cohort
    early = src.with_(signals=src.signals.where(F.col("src_seq") != 2))
    store, _ = first_pass(spark, early, entities=("scores",))
    assert store.read("scores", S.NUMBER_SERIES).where(F.col("patient_id") == 2).count() == 0
    S.sync_pass(spark, store, src, PRESET, entities=("scores",))
    # patient 2's scores are older than the cutoff, but it joined the cohort: backfilled
    assert store.read("scores", S.NUMBER_SERIES).where(F.col("patient_id") == 2).count() == 2
    store2, _ = first_pass(spark, early, entities=("scores",))
    S.sync_pass(spark, store2, src, PRESET, entities=("scores",), backfill=False)
    assert store2.read("scores", S.NUMBER_SERIES).where(F.col("patient_id") == 2).count() == 0


def test_lookup_refresh_keeps_missing_codes(spark):
    src = fixture_a(spark)
    store = new_store(spark)
    S.setup_lookups(spark, store, src, PRESET)
    S.refresh_stored_lookup(store, "units", spark.createDataFrame([(46, "Unit B new")], "unit_id bigint, label string"))
    S.refresh_stored_lookup(store, "units", spark.createDataFrame([], "unit_id bigint, label string"))
    units = {r.unit_id: r.label for r in store.read("units", S.lookup_schema("units")).collect()}
    assert units == {1: "Unit A", 46: "Unit B new"}


def test_stored_query_over_views(spark):
    store, _ = first_pass(spark, fixture_a(spark))
    df = S.stored_query(spark, store, PRESET, "SELECT count(*) AS n FROM scores WHERE patient_id = 1")
    assert df.first().n == 2


def test_jdbc_options_of_a_partitioned_read():
    from wardflow.sources.jdbc import jdbc_options

    opts = jdbc_options("jdbc:example", "SELECT 1", partition_column="id", lower_bound=0, upper_bound=9, num_partitions=3)
    assert opts["dbtable"] == "(SELECT 1) src" and opts["numPartitions"] == "3"


def test_quarantined_row_stays_after_its_patient_left_the_cohort(spark):
    from tests.fixtures import STAYS_A, stays_df

    extra = (9, 1, "1980-06-15", "Adler", "Alex", "C-102", "2026-05-12 09:00:00", 77, 13, 2)
    src = fixture_a(spark).with_(stays=stays_df(spark, STAYS_A + [extra]))
    store, _ = first_pass(spark, src, entities=("admissions",), on_orphan="quarantine")
    others = src.with_(signals=src.signals.where("patient_id <> 1"))
    S.sync_pass(spark, store, others, PRESET, entities=("admissions",), on_orphan="quarantine")
    assert [r.patient_id for r in store.read("admissions_quarantine", S.QUARANTINE).collect()] == [1]


def test_a_long_stay_patient_is_spread_over_tasks(spark):
    from wardflow.operators.cohort import spread_over_time

    rows = spark.range(20_000).selectExpr("1L AS patient_id", "timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS ts")
    cohort = spark.createDataFrame([(1,), (2,)], "patient_id long")
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        for k, v in zip(old, ("-1", "false", "32"), strict=True):
            spark.conf.set(k, v)
        sizes = [r["count"] for r in spread_over_time(rows, cohort).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 20_000 and max(sizes) <= 5_000


def test_filters_and_times_reject_near_misses(spark):
    from wardflow.functions.filters import id_prefix, text_filter
    from wardflow.functions.times import parse_offset_timestamp
    from wardflow.operators.cohort import intersect_criteria

    row = spark.createDataFrame([("  ", -123, "2026-05-02 10:00:00\n")], "t string, i long, at string").select(
        text_filter("t", "blank"), text_filter("t", "not_blank"), id_prefix("i", "12"), parse_offset_timestamp("at")
    ).first()
    assert tuple(row) == (True, False, True, None)
    assert intersect_criteria([]).count() == 0
