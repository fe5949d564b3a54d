"""Streaming jobs on small hand-made inputs landed as files: final state, replay and lateness.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from wardflow.operators.decisions import apply_edits, save_decisions
from wardflow.sources.store import work_root

EDITS = [
    [(1, 10, "decision", "Ja", dt.datetime(2026, 5, 1, 9), "ab"),
     (2, 11, "Decision", "Nein", dt.datetime(2026, 5, 1, 9), "ab"),
     (3, 12, "decision", None, dt.datetime(2026, 5, 1, 9), "cd")],
    [(4, 10, "decision", " nein", dt.datetime(2026, 4, 30, 9), "cd"),
     (5, 99, "decision", "Ja", dt.datetime(2026, 5, 1, 10), "ab"),
     (6, 12, "last_name", "X", dt.datetime(2026, 5, 1, 10), "ab")],
]


def _run_dir(spark) -> str:
    return f"{work_root(spark)}/wardflow-tests/{uuid.uuid4().hex}"


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _drop_last_commit(spark, checkpoint):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    last = max((s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().isdigit()), key=int)
    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits/{last}"), False)


def test_save_decisions_upserts_by_patient(spark):
    stored = spark.createDataFrame([(1, "Ja"), (2, None)], "patient_id long, decision string")
    changes = spark.createDataFrame([(2, "Ja", 1), (2, "Nein", 2), (3, None, 3)], "patient_id long, decision string, seq long")
    assert sorted(tuple(r) for r in save_decisions(stored, changes, "seq").collect()) == [(1, "Ja"), (2, "Nein"), (3, "")]
