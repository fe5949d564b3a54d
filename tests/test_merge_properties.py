"""Merge rules against a plain Python model, over generated batches with repeats and NULLs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardflow.operators.merge import insert_if_absent, upsert

SCHEMA = "a long, b long, seq long, v string"

row = st.tuples(st.sampled_from([1, 2]), st.sampled_from([None, 10, 20]), st.sampled_from(["x", "y", None]))
batches = st.lists(st.lists(row, min_size=0, max_size=6), min_size=1, max_size=3)


def _with_seq(batches_):
    seq, out = 0, []
    for b in batches_:
        rows = []
        for a, k, v in b:
            seq += 1
            rows.append((a, k, seq, v))
        out.append(rows)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches)
def test_upsert_is_last_wins_with_null_keys_equal(spark, raw):
    stored = spark.createDataFrame([], SCHEMA)
    model: dict = {}
    for rows in _with_seq(raw):
        stored = spark.createDataFrame(
            upsert(spark.createDataFrame(rows, SCHEMA), stored, ["a", "b"], "seq").collect(), SCHEMA
        )
        for a, k, s, v in rows:
            model[(a, k)] = (a, k, s, v)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(model.values(), key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches)
def test_insert_if_absent_is_first_wins_and_replay_safe(spark, raw):
    stored = spark.createDataFrame([], SCHEMA)
    model: dict = {}
    seq_batches = [[(a, 10 if k is None else k, s, v) for a, k, s, v in b] for b in _with_seq(raw)]
    for rows in seq_batches + seq_batches:  # every batch is delivered twice
        new = insert_if_absent(spark.createDataFrame(rows, SCHEMA), stored, ["a", "b"], "seq").collect()
        stored = spark.createDataFrame(list(map(tuple, stored.collect())) + list(map(tuple, new)), SCHEMA)
        for a, k, s, v in rows:
            model.setdefault((a, k), (a, k, s, v))
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(model.values(), key=str)
