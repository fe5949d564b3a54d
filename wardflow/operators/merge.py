"""Keyed merge rules of the store: first-wins insert-if-absent, last-wins upsert, orphan checks.

Arrival order is an explicit sequence column (``src_seq``), never the order rows happen to be
fetched in. Picking one row per key uses ``row_number() = 1``, which Spark plans with a
``WindowGroupLimit`` on both sides of the shuffle: every map task keeps only its best row per
key, so a hot key does not drag all its rows through one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick_one(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def first_per_key(df: DataFrame, keys: Sequence[str], seq: str = "src_seq") -> DataFrame:
    """The earliest-arrived row of each key (smallest ``seq``). NULL key parts group together."""
    return _pick_one(df, keys, F.col(seq).asc_nulls_last())


def last_per_key(df: DataFrame, keys: Sequence[str], seq: str = "src_seq") -> DataFrame:
    """The latest-arrived row of each key (largest ``seq``). NULL key parts group together."""
    return _pick_one(df, keys, F.col(seq).desc_nulls_last())


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_equal: bool) -> Column:
    conds = [
        left[k].eqNullSafe(right[f"__k_{k}"]) if null_equal else left[k] == right[f"__k_{k}"] for k in keys
    ]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _keys_of(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(k).alias(f"__k_{k}") for k in keys])


def new_keys_only(batch: DataFrame, stored: DataFrame, keys: Sequence[str], *, null_equal: bool = False) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet (anti join)."""
    sk = _keys_of(stored, keys)
    return batch.join(sk, _key_match(batch, sk, keys, null_equal), "left_anti")


def present_keys(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is stored (semi join, NULL key parts equal)."""
    sk = _keys_of(stored, keys)
    return batch.join(sk, _key_match(batch, sk, keys, True), "left_semi")


def insert_if_absent(batch: DataFrame, stored: DataFrame, keys: Sequence[str], seq: str = "src_seq") -> DataFrame:
    """The rows to add: first arrival per key within the batch, minus keys already stored.
    Stored rows win and never change."""
    return new_keys_only(first_per_key(batch, keys, seq), stored, keys)


def upsert(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    seq: str = "src_seq",
    *,
    null_equal: bool = True,
) -> DataFrame:
    """The whole new table: last arrival per key overwrites every non-key column of a stored
    row, even with NULL; stored keys absent from the batch stay. With ``null_equal`` a NULL
    key part matches a NULL, so replaying a row with a missing time adds nothing."""
    if not keys:
        raise ValueError("an upsert needs a key")
    winners = last_per_key(batch, keys, seq)
    bk = _keys_of(winners, keys)
    kept = stored.join(bk, _key_match(stored, bk, keys, null_equal), "left_anti")
    return kept.unionByName(winners.select(*stored.columns))


def find_orphans(child: DataFrame, parent: DataFrame, fk: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference ``fk`` has no parent row. NULL is never an orphan."""
    pk = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull())
    return child.where(F.col(fk).isNotNull()).join(pk, F.col(fk) == F.col("__pk"), "left_anti")
