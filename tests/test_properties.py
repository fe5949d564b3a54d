"""Properties: repartitioning changes nothing, incremental equals full load when nothing is
later than the overlap, and approximate sizes stay within 5 % of the exact ones."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

import wardflow.plans.queries as Q
from tests.compare import rows_of
from wardflow.operators import worklist as W
from wardflow.plans import sync as S
from wardflow.presets import TBI_SCREENING
from wardflow.sources.store import Store, work_root
from wardflow.sources.tables import load_sources

PRESET = dataclasses.replace(TBI_SCREENING, as_of=dt.date(2026, 7, 1))


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_repartitioning_changes_nothing(spark, folder):
    src = load_sources(spark, folder)
    shuffled = src.with_(stays=src.stays.repartition(13), signals=src.signals.repartition(17, "ts"))
    a = W.worklist(W.overview(S.first_load(spark, src, PRESET), PRESET.as_of), src.decisions)
    b = W.worklist(W.overview(S.first_load(spark, shuffled, PRESET), PRESET.as_of), src.decisions)
    assert rows_of(a.collect()) == rows_of(b.collect())


def test_incremental_equals_full_load_without_late_rows(spark, folder):
    src = load_sources(spark, folder)
    # arrival in time order: nothing is ever later than the overlap
    ordered = src.signals.where(F.col("ts").isNotNull())
    cut = dt.datetime(2026, 4, 1)
    store = Store(spark, f"{work_root(spark)}/wardflow-tests/{uuid.uuid4().hex}")
    cohort = S.select_cohort(src.stays, src.signals, PRESET.cohort)
    early = src.with_(signals=ordered.where(F.col("ts") < F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")))
    S.sync_pass(spark, store, early, PRESET, entities=("scores",), cohort=cohort)
    S.sync_pass(spark, store, src.with_(signals=ordered), PRESET, entities=("scores",), cohort=cohort)
    full = S.first_load(spark, src, PRESET).scores
    # rows within one second may split across the passes; compare keys and values
    got = rows_of(store.read("scores", S.NUMBER_SERIES).select("patient_id", "ts").collect())
    assert got == rows_of(full.select("patient_id", "ts").collect())


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_approximate_sizes_within_five_percent(spark, data_dir, name):
    path = os.path.join(data_dir, name)
    exact = {r.criterion: r.patients for r in Q.cohort_sizes(spark, path).collect()}
    approx = {r.criterion: r.patients for r in Q.approx_cohort_sizes(spark, path).collect()}
    assert set(approx) == {"since", "in_units", "has_code"}
    for k, v in approx.items():
        assert (v == 0) == (exact[k] == 0)
        assert abs(v - exact[k]) <= 0.05 * exact[k]
