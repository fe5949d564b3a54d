"""The registry store: commits over several tables, earlier states, buckets and two writers."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from wardflow.plans.registry import store_decisions
from wardflow.plans.sync import DECISIONS, NUMBER_SERIES, append_series_rows
from wardflow.sources.store import Conflict, Store, work_root


@pytest.fixture
def store(spark) -> Store:
    return Store(spark, f"{work_root(spark)}/wardflow-tests/{uuid.uuid4().hex}")


@pytest.fixture
def numbers(spark):
    return lambda *values: spark.createDataFrame([(v,) for v in values], "x long")


def content(store, name="t"):
    return sorted(r.x for r in store.read(name, store.spark.createDataFrame([], "x long").schema).collect())


def test_a_table_of_many_commits_is_one_scan(spark, store):
    day = dt.datetime(2026, 1, 15, 8)
    with store.transaction() as tx:
        for i in range(100):
            append_series_rows(tx, "scores", spark.createDataFrame([(i, day + dt.timedelta(days=i), float(i), i)], NUMBER_SERIES))
    rows = store.read("scores", NUMBER_SERIES)
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert rows.count() == 100
    march = store.read("scores", NUMBER_SERIES, where=F.col("ts_month") == F.lit(dt.date(2026, 3, 1)))
    assert {r.ts.month for r in march.collect()} == {3}
    store.fold("scores")
    assert store.parts("scores") == 1
    assert sorted(r.patient_id for r in store.read("scores", NUMBER_SERIES).collect()) == list(range(100))


def test_readers_see_whole_commits_only(store, numbers):
    store.replace("t", numbers(1))
    store.replace("u", numbers(1))
    first = store.last_commit()
    with store.transaction() as tx:
        tx.append("t", numbers(2))
        tx.replace("u", numbers(2))
        assert (content(tx), content(tx, "u")) == ([1, 2], [2])
        assert (content(store), content(store, "u")) == ([1], [1])
    assert (content(store), content(store, "u")) == ([1, 2], [2])
    assert (content(store.at(first)), content(store.at(first), "u")) == ([1], [1])


def test_a_failed_commit_leaves_no_trace(store, numbers):
    store.replace("t", numbers(1))
    folders = store._names("t")
    with pytest.raises(ZeroDivisionError), store.transaction() as tx:
        tx.append("t", numbers(2))
        1 / 0
    assert content(store) == [1] and store._names("t") == folders


def test_one_changed_key_rewrites_one_bucket(spark, store):
    rows = spark.range(1000).select(F.col("id").alias("patient_id"), F.lit("Ja").alias("decision"))
    store.replace_bucketed("decisions", rows, "patient_id")
    before = {f.path for f in store_files(store, "decisions")}
    store_decisions(store, spark.createDataFrame([(7, "Nein")], DECISIONS))
    after = {f.path for f in store_files(store, "decisions")}
    assert len(before - after) == len(after - before) == 1
    got = {r.patient_id: r.decision for r in store.read("decisions", DECISIONS).collect()}
    assert got == dict.fromkeys(range(1000), "Ja") | {7: "Nein"}


def store_files(store, name):
    return store.read(name, DECISIONS).select(F.input_file_name().alias("path")).distinct().collect()


def test_two_saves_from_the_same_state_both_survive(spark, store):
    store.replace_bucketed("decisions", spark.createDataFrame([(1, ""), (2, "")], DECISIONS), "patient_id")
    other, pending = Store(spark, store.root), ["once"]
    real = Store._commit

    def interrupted(self):
        if pending:  # another reviewer saves after this one has read and written, but not committed
            pending.clear()
            store_decisions(other, spark.createDataFrame([(2, "Nein"), (3, "Ja")], DECISIONS))
        real(self)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "_commit", interrupted)
        store_decisions(store, spark.createDataFrame([(1, "Ja"), (3, "Nein"), (3, None)], DECISIONS))
    assert {r.patient_id: r.decision for r in store.read("decisions", DECISIONS).collect()} == {1: "Ja", 2: "Nein", 3: "Nein"}


def test_writers_of_other_tables_do_not_conflict(spark, store, numbers):
    store.replace("t", numbers(1))
    other = Store(spark, store.root)
    with store.transaction() as tx:
        tx.append("t", numbers(2))
        other.replace("u", numbers(5))
    assert (content(store), content(store, "u")) == ([1, 2], [5])
    with pytest.raises(Conflict), store.transaction() as tx:
        tx.append("t", numbers(3))
        other.append("t", numbers(4))
    assert content(store) == [1, 2, 4]


def test_purge_deletes_only_what_this_store_wrote(spark, store, numbers):
    store.replace("t", numbers(1, 2))
    other = Store(spark, store.root)
    other.replace("t", numbers(2))
    other.replace("t", numbers(3))
    left = other.purge(["t"])
    assert len(left) == 1 and len(other._names("t")) == 2
    assert store.purge(["t"]) == [] and store._names("t") == [n for n in other._names("t")]
    assert content(store) == [3]
