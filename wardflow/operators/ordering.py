"""Global positions over a sorted DataFrame without funnelling it through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single partition. Here
the rows are range-partitioned and sorted instead; each row gets a per-partition sequence
number from ``monotonically_increasing_id`` (partition index in the upper bits), the sorted
result is checkpointed so that both passes below see the same partitioning, and the row
counts of the partitions (one row per partition, a proven bound) are turned into offsets and
broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import ensure_checkpoint_dir

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row under ``order`` (which must be total)."""
    rid, part = "__rid", "__part"
    ensure_checkpoint_dir(df.sparkSession)
    ranked = df.orderBy(*order).withColumn(rid, F.monotonically_increasing_id())
    # Persisting first lets the checkpoint's count and its write share one computation.
    cached = ranked.persist(StorageLevel.MEMORY_AND_DISK)
    ranked = cached.checkpoint(eager=True)
    cached.unpersist()
    with_part = ranked.withColumn(part, F.shiftright(F.col(rid), _ROW_BITS))
    counts = with_part.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        part,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    out = with_part.join(F.broadcast(offsets), part, "inner").withColumn(
        name, (F.col("__off") + F.col(rid).bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("long")
    )
    return out.drop(rid, part, "__off")


def distinct_rank_values(df: DataFrame, column: str, name: str = "rank") -> DataFrame:
    """Distinct non-NULL values of ``column`` with their 1-based rank in ascending order."""
    vals = df.where(F.col(column).isNotNull()).select(column).distinct()
    return with_position(vals, [F.col(column).asc()], name)


def order_by_columns(df: DataFrame, spec: Sequence[tuple[str, str]], key: str = "patient_id", name: str = "pos") -> DataFrame:
    """User sort on any columns, each ``asc``/``desc`` with an explicit NULL placement, e.g.
    ``[("unit", "asc_nulls_first"), ("age", "desc_nulls_last")]``; ``key`` breaks ties."""
    order = [getattr(F.col(c), how)() for c, how in spec] + [F.col(key).asc()]
    return with_position(df, order, name)


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int]) -> dict[int, object]:
    """The distinct values of ``column`` at the given 1-based ascending ranks.

    Ranks are computed distributed; only the requested handful of values reach the driver.
    """
    ranked = distinct_rank_values(df, column, "__rank")
    rows = ranked.where(F.col("__rank").isin([int(r) for r in ranks])).select("__rank", column).collect()
    return {r["__rank"]: r[column] for r in rows}


def distinct_count(df: DataFrame, column: str) -> int:
    """Exact number of distinct non-NULL values of ``column``."""
    return df.where(F.col(column).isNotNull()).select(column).distinct().count()
