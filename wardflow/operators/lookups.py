"""Code-to-label lookups: built from warehouse dimensions or literal rows, refreshed by key.

Lookups are small by construction (one row per code of one parameter or of the unit list);
the planner broadcasts them when adaptive execution measures them under the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_lookup(df: DataFrame, code: str, label: str, out_code: str | None = None) -> DataFrame:
    """One row per non-NULL code. Where a code has several labels, the least non-NULL label in
    code-point order wins (UTF-8 byte order equals code-point order); NULL only if all are NULL.
    Labels are kept exactly as stored."""
    out_code = out_code or code
    return (
        df.where(F.col(code).isNotNull())
        .groupBy(F.col(code).alias(out_code))
        .agg(F.min(label).alias("label"))
    )


def unit_lookup(units: DataFrame, listed: Sequence[int]) -> DataFrame:
    """Labels of the listed care units; listed units without a row give none."""
    return distinct_lookup(units.where(F.col("unit_id").isin(list(listed))), "unit_id", "label")


def code_lookup(texts: DataFrame, parameter: int) -> DataFrame:
    """Labels of the codes of one coded parameter."""
    return distinct_lookup(texts.where(F.col("parameter_id") == parameter), "text_id", "label")


def static_lookup(spark: SparkSession, rows: Sequence[tuple[int, str]], code: str) -> DataFrame:
    """A lookup from literal rows."""
    schema = T.StructType([T.StructField(code, T.LongType()), T.StructField("label", T.StringType())])
    return spark.createDataFrame([(int(c), str(v)) for c, v in rows], schema)


def refresh_lookup(old: DataFrame, batch: DataFrame, code: str) -> DataFrame:
    """Replace labels by code and keep codes the batch lacks. Each batch code overwrites its
    old row, even with a NULL label; an empty batch changes nothing."""
    return old.join(batch.select(code), code, "left_anti").unionByName(batch.select(code, "label"))


def decode(df: DataFrame, lookup: DataFrame, code: str, out: str, lookup_code: str | None = None) -> DataFrame:
    """Left equi-join from a code column to its label. Unknown or NULL codes give NULL.

    Lookups come from ``distinct_lookup`` or literal rows, so they hold one row per code; the
    planner broadcasts them when their estimated size is under the broadcast threshold.
    """
    lookup_code = lookup_code or code
    lk = lookup.select(F.col(lookup_code).alias("__code"), F.col("label").alias(out))
    return df.join(lk, df[code] == lk["__code"], "left").drop("__code")
