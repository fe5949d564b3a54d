"""Near-duplicate vectors by product quantisation.

An index has coarse lists around centroids and, for the vectors of a list, short codes of what
the centroid leaves over. A vector is compared with the lists that a similar one can lie in:
distances come from lookup tables against the codes, and what they leave is confirmed by the
exact cosine in double precision. The index is fitted on a bounded sample; every vector is in it
and every vector is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.staging import Staging

#: Vectors the index is fitted on, at most.
SAMPLE_ROWS = 16_384
MOST_LISTS = 1_024
CODES = 64
PARTS = 16
#: How far beyond a list's border a similar vector is looked for, in standard deviations of a
#: link of the largest length across that border.
PROBE_WIDTH = 4.0
#: Indexed vectors and queries that meet in one task; longer lists are split into blocks.
INDEX_ROWS = 4_096
QUERY_ROWS = 16_384


def _clusters(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``k`` clusters (k-means from evenly spaced rows; empty ones stay in place)."""
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        near = nearest(x, centres)
        sums, n = np.zeros_like(centres), np.bincount(near, minlength=k)
        np.add.at(sums, near, x)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the nearest centre of each row."""
    half = np.square(centres).sum(1) / 2
    return np.concatenate([(x[i : i + 2048] @ centres.T - half).argmax(1) for i in range(0, len(x), 2048)] or [np.zeros(0, int)])


@dataclass
class VectorIndex:
    """Centroids of the coarse lists, for each part of a vector the centres of its codes, and
    ``spread``, the covariance of what the centroids leave over, scaled to a trace of 1."""

    centroids: np.ndarray
    books: list[np.ndarray]
    spread: np.ndarray
    least: float

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, least: float) -> VectorIndex:
        """Fit to unit vectors; the number of lists follows the number of ``rows`` to index."""
        k = int(min(max(1, np.sqrt(rows)), MOST_LISTS, len(sample)))
        centroids = _clusters(sample, k)
        rest = sample - centroids[nearest(sample, centroids)]
        parts = np.array_split(np.arange(sample.shape[1]), min(PARTS, sample.shape[1]))
        books = [_clusters(rest[:, p], min(CODES, len(rest))) for p in parts]
        return cls(centroids, books, rest.T @ rest / max(np.square(rest).sum(), 1e-12), least)

    @property
    def reach(self) -> float:
        """Largest distance between linked unit vectors."""
        return float(np.sqrt(2 - 2 * self.least))

    def _between(self, metric: np.ndarray) -> np.ndarray:
        """Squared distance of every two centroids under ``metric``."""
        products = self.centroids @ metric @ self.centroids.T
        return np.maximum(np.diag(products)[:, None] + np.diag(products) - 2 * products, 1e-12)

    def widths(self) -> tuple[np.ndarray, np.ndarray]:
        """Distance of every two centroids, and how far from the border between their lists links
        may start. Links spread like the rest of the vectors, but no less than evenly over all
        dimensions, and never farther than their whole length."""
        apart = self._between(np.eye(self.centroids.shape[1]))
        across = np.maximum(self._between(self.spread) / apart, 1 / self.centroids.shape[1])
        return np.sqrt(apart), self.reach * np.minimum(PROBE_WIDTH * np.sqrt(across), 1)

    def probes(self, x: np.ndarray, widths: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows and lists to search for them, and the list that each row itself lies in. The own
        list is always searched, and each later one whose border is near enough: a link between
        two lists is found from the earlier one."""
        far = np.square(self.centroids).sum(1) - 2 * x @ self.centroids.T
        home = far.argmin(1)
        border = (far - far[np.arange(len(x)), home][:, None]) / (2 * widths[0][home])
        near = (border <= widths[1][home]) & (np.arange(len(self.centroids)) > home[:, None])
        near[np.arange(len(x)), home] = True
        row, to = np.nonzero(near)
        return row, to, home

    def links(self, place: int, queries: np.ndarray, indexed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, indexed vector of list ``place``) with a cosine of ``least`` or more."""
        rest, parts = indexed - self.centroids[place], np.array_split(np.arange(indexed.shape[1]), len(self.books))
        codes = [nearest(rest[:, p], book) for p, book in zip(parts, self.books, strict=True)]
        lost = np.sqrt(sum(np.square(rest[:, p] - book[c]).sum(1) for p, book, c in zip(parts, self.books, codes, strict=True)))
        limit = np.square(self.reach + lost + 1e-3)[:, None]  # no link is farther than this from its code
        step = max(1, (1 << 19) // max(1, len(indexed)))
        coded = np.square(np.hstack([book[c] for book, c in zip(self.books, codes, strict=True)])).sum(1)[:, None]
        for at in range(0, len(queries), step):
            x = (queries[at : at + step] - self.centroids[place]).astype(np.float32)
            shared = np.zeros((len(indexed), len(x)), np.float32)
            for p, book, code in zip(parts, self.books, codes, strict=True):
                shared += (book.astype(np.float32) @ x[:, p].T)[code]
            # |x - y|^2 = |x|^2 + |y|^2 - 2xy, where the tables give xy
            y, q = np.nonzero(shared >= ((coded - limit) / 2 + np.square(x).sum(1) / 2).astype(np.float32))
            good = [np.einsum("ij,ij->i", queries[at + q[i : i + 65536]], indexed[y[i : i + 65536]]) >= self.least for i in range(0, len(q), 65536)]
            keep = np.concatenate(good) if good else np.zeros(0, bool)
            yield at + q[keep], y[keep]


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which rows are usable, and their unit vectors in double precision. Not usable are null and
    zero vectors and those with a null or non-finite component."""
    usable, rows = np.zeros(len(column), bool), []
    for i, vector in enumerate(column):
        if vector.is_valid and len(vector.values) and not vector.values.null_count:
            x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            size = np.abs(x).max()
            if np.isfinite(size) and size > 0:
                usable[i] = True
                rows.append(x / size / np.linalg.norm(x / size))
    return usable, rows


def _prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors and their digests; both are null where a vector can link with nothing."""
    for batch in batches:
        usable, rows = unit_vectors(batch.column(1))
        raw = [x.tobytes() for x in rows]
        prints = [hashlib.blake2b(x, digest_size=16).digest() for x in raw]
        place = pa.array(np.cumsum(usable) - 1, mask=~usable)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.binary()).take(place), pa.array(raw, pa.binary()).take(place)], ["vec", "print", "unit"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def _assign(index: VectorIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths = index.widths()
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                row, to, home = index.probes(_matrix(batch.column("unit")), widths)
                lists = [to[row == i].astype(np.int32).tolist() for i in range(batch.num_rows)]
                columns = [batch.column(c) for c in ("vec", "copies", "unit")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(home.astype(np.int32)), pa.array(lists, pa.list_(pa.int32()))], ["vec", "copies", "unit", "home", "probes"])

    return run


def _search(index: VectorIndex) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(indexed: pa.Table, queries: pa.Table) -> pa.Table:
        empty = pa.table({"vec": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "joined": pa.array([], pa.int64())})
        if not indexed.num_rows or not queries.num_rows:
            return empty
        y, x = indexed.column("vec").to_numpy(), queries.column("vec_").to_numpy()
        copies, links = np.r_[queries.column("copies_").to_numpy(), indexed.column("copies").to_numpy()], np.zeros(len(x) + len(y), np.int64)
        ids, where = np.unique(np.r_[x, y], return_inverse=True)
        label, place = np.arange(len(ids)), indexed.column("home")[0].as_py()
        elsewhere = queries.column("from_").to_numpy() != place
        for q, d in index.links(place, _matrix(queries.column("unit_")), _matrix(indexed.column("unit"))):
            other = x[q] != y[d]
            q, d = q[other], d[other]
            np.add.at(links, q, copies[len(x) + d])
            once = elsewhere[q]  # vectors of the same list find each other both ways
            np.add.at(links, len(x) + d[once], copies[q[once]])
            a, b = where[q], where[len(x) + d]
            while len(a):  # the smallest label spreads over the links
                low = np.minimum(label[a], label[b])
                old = label.copy()
                np.minimum.at(label, label[a], low)
                np.minimum.at(label, label[b], low)
                np.minimum.at(label, a, low)
                np.minimum.at(label, b, low)
                label = label[label]
                if (label == old).all():
                    break
        joined, some = np.flatnonzero(label != np.arange(len(ids))), np.flatnonzero(links)
        counted = np.r_[x, y][some]
        return pa.table({"vec": np.r_[counted, ids[joined]], "links": np.r_[links[some], np.zeros(len(joined), np.int64)], "joined": np.r_[counted, ids[label[joined]]]})

    return run


def similar_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: the id, ``n_links`` (other vectors with a cosine of ``least`` or more),
    ``component_id`` (smallest id reachable over links, its own included) and ``kept`` (whether
    that is the vector itself). Ids are integers; vectors have one length; other columns are
    ignored. An empty table gives an empty result.

    Null and zero vectors, those with a null or non-finite component and those without an id link
    with nothing. A repeated row counts as one more vector.
    Vectors with equal directions are collapsed first. Links are counted where they are found
    and connections returned as spanning trees, so no group is expanded into its pairs.
    """
    spark, staging = vectors.sparkSession, Staging(vectors.sparkSession)
    ids = vectors.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).alias("v"))
    rows = staging.write(ids.mapInArrow(_prepared, "vec long, print binary, unit binary"), "vectors")
    usable = F.col("print").isNotNull() & F.col("vec").isNotNull()
    first = rows.where(usable).groupBy("print").agg(F.min(F.struct("vec", "unit")).alias("s"), F.count(F.lit(1)).alias("copies"))
    first = staging.write(first.select("print", "s.vec", "s.unit", "copies"), "distinct-vectors")
    sample = first.select("unit").orderBy(F.xxhash64("unit")).limit(SAMPLE_ROWS).toArrow()
    single = rows.where(~usable).select("vec", F.lit(0).cast("long").alias("n_links"), F.col("vec").alias("component"))
    if not sample.num_rows:
        return single.select(F.col("vec").alias(id_col), "n_links", F.col("component").alias("component_id"), F.lit(True).alias("kept"))
    index = VectorIndex.fit(_matrix(sample.column("unit")), first.count(), least)
    placed = staging.write(first.mapInArrow(_assign(index), "vec long, copies long, unit binary, home int, probes array<int>"), "placed-vectors")
    blocks = lambda n, most: F.ceil(F.coalesce(n, F.lit(1)) / most).cast("int")
    asked = placed.select(F.explode("probes").alias("home")).groupBy("home").agg(F.count(F.lit(1)).alias("queries"))
    sizes = placed.groupBy("home").agg(F.count(F.lit(1)).alias("rows")).join(asked, "home", "left")
    sizes = spark.createDataFrame(sizes.select("home", blocks(F.col("rows"), INDEX_ROWS).alias("bi"), blocks(F.col("queries"), QUERY_ROWS).alias("bq")).collect(), "home int, bi int, bq int")
    own = lambda n: F.pmod(F.xxhash64("vec"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    indexed = placed.select("vec", "copies", "unit", "home").join(F.broadcast(sizes), "home").select("home", "vec", "copies", "unit", own("bi").alias("i"), every("bq").alias("q"))
    queries = placed.select("vec", "copies", "unit", F.col("home").alias("from"), F.explode("probes").alias("home")).join(F.broadcast(sizes), "home")
    queries = queries.select("home", "from", "vec", "copies", "unit", own("bq").alias("q"), every("bi").alias("i"))
    queries = queries.toDF("home_", "from_", "vec_", "copies_", "unit_", "q_", "i_")
    found = indexed.groupBy("home", "i", "q").cogroup(queries.groupBy("home_", "i_", "q_")).applyInArrow(_search(index), "vec long, links long, joined long")
    found = staging.write(found, "vector-links")
    joined = connected_components(found.select(F.col("vec").alias("a"), F.col("joined").alias("b")), staging)
    counts = found.groupBy("vec").agg(F.sum("links").alias("links"))
    known = first.select("print", "vec", "copies").join(counts, "vec", "left").join(joined.withColumnRenamed("node", "vec"), "vec", "left")
    known = known.select("print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component"))
    out = rows.where(usable).select("vec", "print").join(known, "print").select("vec", "n_links", "component").unionByName(single)
    return out.select(F.col("vec").alias(id_col), "n_links", F.col("component").alias("component_id"), F.col("vec").eqNullSafe(F.col("component")).alias("kept"))
