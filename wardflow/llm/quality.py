"""Quality scores from a quadratic discriminant over statistics of a text's surface.

Each class of labelled documents is a Gaussian over the transformed statistics, its covariance
shrunk towards a diagonal one. The score is the difference of the two log densities, found with
cached Cholesky factors. The classes' moments are sums over all labelled rows, made by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.shingles import text_bytes, text_slices, word_hashes

STATISTICS = ("words", "word_length", "capitals", "digits", "symbols", "marks", "lines", "repeats", "variety")
#: Share of the diagonal in the classes' covariances, for a class of so many rows or more.
SHRINKAGE = 0.05
SHRINKAGE_ROWS = 200

_KINDS = np.zeros((4, 256), bool)
_KINDS[0, ord("A") : ord("Z") + 1] = True
_KINDS[1, ord("0") : ord("9") + 1] = True
_KINDS[2, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = True
_KINDS[3, [ord(c) for c in "!?,.;:'\"()-"]] = True


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text: logarithms of counts and shares, offset so that
    zeros are finite. A null text counts as empty."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)

    def total(mask: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(mask)]
        return sums[offsets[1:]] - sums[offsets[:-1]]

    hashes, words = word_hashes(texts)
    stops = np.cumsum(words)
    same = np.r_[0, np.cumsum(np.r_[False, hashes[1:] == hashes[:-1]])] if len(hashes) else np.zeros(1, np.int64)
    repeats = same[stops] - same[np.minimum(stops - words + 1, stops)]
    different = np.array([len(np.unique(hashes[b - n : b])) for b, n in zip(stops, words, strict=True)])
    some, count = np.maximum(sizes, 1), np.maximum(words, 1)
    shares = [total(kind[data]) / some for kind in _KINDS]
    share = lambda x: np.log(x + 0.005)
    return np.column_stack([
        np.log1p(words), np.log1p(sizes / count), *map(share, shares), share(total(data == 10) / count), share(repeats / count),
        np.log1p(different) / np.log1p(np.maximum(words, 2)),
    ])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``statistics`` as a function of a column."""
    for batch in batches:
        rows = [statistics(texts) for texts in text_slices(batch)]
        flat = np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))
        yield pa.ListArray.from_arrays(pa.array((np.arange(len(flat) + 1) * len(STATISTICS)).astype(np.int32)), pa.array(flat.ravel()))


@dataclass
class QualityModel:
    """Mean, Cholesky factor of the covariance, and log share of the bad and the good class."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    priors: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance from 0 to 1 that rows of statistics belong to good documents."""
        density = []
        for mean, factor, prior in zip(self.means, self.factors, self.priors, strict=True):
            distance = np.square(np.linalg.solve(factor, (x - mean).T)).sum(0)
            density.append(prior - distance / 2 - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def train(rows: DataFrame) -> QualityModel:
    """Fit to ``rows`` with ``stats`` (from ``text_statistics``) and ``quality`` (0 or 1; null is
    left out). A class without rows gets the moments of all rows."""
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = [F.sum(F.col("stats")[i]) for i in range(d)] + [F.sum(F.col("stats")[i] * F.col("stats")[j]) for i, j in pairs]
    table = rows.where("quality in (0, 1)").groupBy(F.col("quality").cast("int").alias("quality")).agg(F.count(F.lit(1)), *sums).collect()
    moments = {r[0]: np.array(r[1:], float) for r in table}
    every = sum(moments.values(), np.zeros(1 + d + len(pairs)))
    means, factors, priors = [], [], []
    for label in (0, 1):
        own = moments.get(label, every)
        n = max(own[0], 1)
        mean, second = own[1 : d + 1] / n, np.zeros((d, d))
        for (i, j), s in zip(pairs, own[d + 1 :] / n, strict=True):
            second[i, j] = second[j, i] = s
        spread = second - np.outer(mean, mean)
        keep = 1 - max(SHRINKAGE, min(1.0, SHRINKAGE * SHRINKAGE_ROWS / n))
        spread = keep * spread + (1 - keep) * np.diag(np.diag(spread)) + 1e-3 * np.eye(d)
        means.append(mean)
        factors.append(np.linalg.cholesky(spread))
        priors.append(float(np.log((moments.get(label, np.zeros(1))[0] + 1) / (every[0] + 2))))
    return QualityModel(means, factors, priors)


def quality(stats: str | Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of a column of ``text_statistics``, higher for good documents."""

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy().reshape(-1, len(STATISTICS))))

    return score(stats)
