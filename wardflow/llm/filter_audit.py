"""Audit of how filters interact: what each removes in every order in which they can run.

Spark counts the documents of each part by which of the five filters they fail. These counts form
a tensor with one axis per filter; contracting each axis with "passes", "fails" or "all" gives
every number of every order, so the texts are read once and not 120 times.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The filters: few words, few different words, many capitals, odd signs, and copies.
FILTERS = "ABCDE"
PASS, FAIL, ALL = range(3)
_SELECT = np.array([[1, 0], [0, 1], [1, 1]])
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each of the filters that look at it alone (all but the last)."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]", ""))
    return [
        F.size(words) < 200,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        capitals * 100 > F.length(text) * 3,
        text.rlike("[#$%&*|]"),
    ]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: part, fails (a bit per filter, the first one
    highest), n, good and toxic (those with the label 1).

    A document is a copy if one with a smaller ``doc_id`` has the same text. Of rows that share id
    and text, all but one count as copies. Rows without an id are copies of any that has one, but
    not of each other. Null texts and parts count as empty, missing labels as 0.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((f.cast("int") * (1 << (4 - n)) for n, f in enumerate(text_failures(text))), F.lit(0))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), bits.alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *(F.coalesce(F.max((F.col(of) == 1).cast("int")), F.lit(0)).alias(name) for of, name in (("quality", "good"), ("toxic", "toxic")))
    )
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Copies are counted before any comparison, so a text of many copies is one row per task here.
    alike = rows.groupBy("digest", "part", "fails", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    least = F.min("first").over(Window.partitionBy("digest"))
    firsts = F.when(least.isNull(), F.col("n")).when(F.col("first") == least, 1).otherwise(0)
    split = alike.withColumn("firsts", firsts).select(
        "part", "good", "toxic",
        F.explode(F.array(
            F.struct("fails", F.col("firsts").alias("n")),
            F.struct((F.col("fails") + 1).alias("fails"), (F.col("n") - F.col("firsts")).alias("n")),
        )).alias("of"),
    )
    count = lambda weight: F.sum(F.col("of.n") * weight)
    return split.groupBy("part", F.col("of.fails").alias("fails")).agg(
        count(F.lit(1)).alias("n"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic")
    )


def interactions(tensor: np.ndarray) -> list[tuple]:
    """The rows of ``REPORT`` after the part, from counts of shape (3, 2, 2, 2, 2, 2): all, good and
    toxic documents by whether they fail each filter."""
    every = np.einsum("mabcde,va,wb,xc,yd,ze->mvwxyz", tensor, *[_SELECT] * 5, optimize=True)

    def counts(default: int, **chosen: int) -> np.ndarray:
        return every[(slice(None), *(chosen.get(f, default) for f in FILTERS))]

    out, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        for step, name in enumerate(order, 1):
            passed = dict.fromkeys(order[: step - 1], PASS)
            removed = counts(ALL, **passed, **{name: FAIL})
            shapley[name] += removed[0]
            out.append((
                "".join(order), step, counts(ALL, **passed, **{name: PASS})[0], removed[0], counts(ALL, **{name: FAIL})[0] - removed[0],
                counts(PASS, **{name: FAIL})[0], removed[1], removed[2],
            ))
    return [(*row, shapley[row[0][row[1] - 1]]) for row in out]


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (``lang``), order of the filters and step: documents ``kept`` after it and
    ``removed`` by it, ``redundant`` (its filter fails them, but an earlier one removed them),
    ``unique_fails`` (no other filter fails them), ``good_lost`` and ``toxic_lost`` (removed here and
    labelled so), and ``shapley``, what its filter removes summed over all orders.

    See ``failure_counts`` for nulls and repeats. An empty table gives no rows.
    """
    names = [c.split()[0] for c in REPORT.split(", ")]

    def report(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tensor = np.zeros((3, 32), np.int64)
        tensor[:, rows["fails"]] = rows[["n", "good", "toxic"]].to_numpy().T
        return pd.DataFrame([(key[0], *r) for r in interactions(tensor.reshape(3, 2, 2, 2, 2, 2))], columns=names)

    return failure_counts(docs, labels).groupBy("part").applyInPandas(report, REPORT)
