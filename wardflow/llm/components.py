"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of ``links`` (long columns
    ``a``, ``b``; self-links and repeats allowed, rows with a null ignored).

    Each pass links every node's larger neighbours, then its smaller ones, to the smallest node
    it knows, which turns each component into a star around its smallest node in a number of
    passes that grows with the logarithm of its size. Minima are pre-aggregated before each
    shuffle and joined back, so a node with very many links is never gathered in one task.
    """
    pairs = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs, before = staging.write(pairs, "links"), None
    while True:
        counted = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if counted == before or counted[0] == 0:
            break
        before, old = counted, pairs
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = pairs.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u").select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("x"))
        pairs = staging.write(smaller.select("x.u", F.col("x.m").alias("v")).where("u != v").distinct(), "links")
        staging.drop(old)
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
