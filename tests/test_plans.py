"""Plan properties: no Python on the hot path, no pair-producing joins, filters at the scan,
and global positions computed without a single-partition window."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import wardflow.plans.queries as Q
from wardflow.operators.ordering import values_at_ranks, with_position

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")
PLANNED = ["cohort_select", "overview", "restrict_signals_to_cohort", "split_signals", "incremental_extract",
           "latest_score", "orphan_report", "normalize_location_times", "approx_cohort_sizes"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_pairs(spark, folder, name):
    text = plan_text(getattr(Q, name)(spark, folder))
    assert not [f for f in FORBIDDEN if f in text]


def test_cursor_cutoff_and_parameter_reach_the_scan(spark, folder):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan_text(Q.incremental_extract(spark, folder))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    scans = [line for line in text.split("\n") if "FileScan" in line and "src_seq" in line]
    # the three series come from one scan of the fact table, each with its own cutoff
    assert len(scans) == 1
    assert "In(parameter_id, [10480,13736,25583])" in scans[0]
    assert "And(EqualTo(parameter_id,13736),GreaterThan(ts," in scans[0]


def test_overview_scans_the_fact_table_twice(spark, folder):
    df = Q.overview(spark, folder)
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    # once for the diagnosis criterion and once for all series together
    scans = [line for line in final.split("\n") if "FileScan" in line and "patient_id" in line and "parameter_id" in line]
    assert len(scans) <= 2


def test_criteria_read_only_their_columns(spark, folder):
    text = plan_text(Q.criterion_since(spark, folder))
    assert "ReadSchema: struct<patient_id:bigint,admitted_at:timestamp_ntz>" in text
    assert "GreaterThanOrEqual(admitted_at," in text


def test_positions_match_a_brute_force_sort(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1.0, 2.5, 3.0, 7.0]), rnd.randrange(50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, score double, grp long").repartition(7)
    got = {r.id: r.pos for r in with_position(df, [F.col("score").asc_nulls_last(), F.col("id")]).collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


def test_values_at_ranks(spark):
    df = spark.createDataFrame([(v,) for v in [5, 3, 3, None, 9, 1, 7, 7]], "v long")
    assert values_at_ranks(df, "v", [1, 3, 5]) == {1: 1, 3: 5, 5: 9}
