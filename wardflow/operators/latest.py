"""Per-patient "latest" reductions of stored history.

Three NULL rules coexist and are kept apart on purpose:

* ``latest_row`` takes one whole row (newest time, NULL times last).
* ``latest_coded`` takes the code of the newest row, even when that code is NULL.
* ``latest_measurement`` works column by column: the newest non-NULL value, and the newest
  time even when its value is NULL.

The two column-wise reductions are ``max_by``/``max`` aggregates: they plan as hash
aggregates with a map-side partial step, so a long-stay patient with millions of rows is
reduced per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID = "patient_id"


def latest_row(df: DataFrame, ts: str, key: str = ID, tiebreak: str | None = "src_seq") -> DataFrame:
    """Each key's newest row by ``ts`` (NULL times rank last), then by ``tiebreak`` desc."""
    order = [F.col(ts).desc_nulls_last()]
    if tiebreak:
        order.append(F.col(tiebreak).desc_nulls_last())
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_measurement(df: DataFrame, ts: str, value: str, out_value: str, out_ts: str, key: str = ID) -> DataFrame:
    """Per key: the value of the newest row with a non-NULL value, and the newest time overall."""
    return df.groupBy(key).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(ts))).alias(out_value),
        F.max(ts).alias(out_ts),
    )


def latest_coded(df: DataFrame, ts: str, code: str, key: str = ID) -> DataFrame:
    """Per key: the newest time and that row's code, with no fallback when the code is NULL.
    Rows without a time never count."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(key)
        .agg(F.max(ts).alias(ts), F.max_by(F.col(code), F.col(ts)).alias(code))
    )


def last_seen(df: DataFrame, ts: str, out: str = "last_ts", key: str = ID) -> DataFrame:
    """Newest time per key."""
    return df.groupBy(key).agg(F.max(ts).alias(out))

