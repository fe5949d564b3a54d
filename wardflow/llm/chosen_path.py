"""Near-duplicate documents by a chosen-path set similarity join.

Every document is a set of word shingles. Its minwise tokens (for each of ``TOKENS`` hash
functions the smallest value over the set) agree between two sets as often as the sets are
similar. Several independent trees branch the documents by a few chosen tokens. A node that
holds few documents is compared exhaustively; a larger one branches again by tokens chosen
for that node. Two picks a node keep a pair at the threshold together with a chance above
0.96 in each tree, at any depth, so ``TREES`` trees miss less than one such pair in 10,000.

What the nodes give are candidates. They only decide which documents are looked at together;
links are confirmed on the full shingle sets. Connections are returned as spanning forests,
never as all pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.shingles import mix, shingle_sets, text_slices
from wardflow.llm.staging import Staging

TOKENS = 64
TREES = 3
PICKS = 2
#: A node of so many documents is compared exhaustively; a larger one branches, at most
#: ``DEPTH`` times. What is still together then goes to the exact comparison as one class.
NODE_ROWS = 4096
DEPTH = 4
#: Documents and bytes of text whose full sets one task holds, twice (see ``_confirmed``).
BLOCK_ROWS = 2048
BLOCK_BYTES = 64 << 20

_ROW = "doc long, n long, bytes long, print binary, tokens binary"
_rng = np.random.default_rng(5_003)
_SCALE = _rng.integers(1, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(1, 1 << 63, TOKENS, dtype=np.uint64)


def minwise_tokens(flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of ``TOKENS`` 32-bit minwise tokens for each non-empty set in ``flat``."""
    starts = np.cumsum(sizes) - sizes
    out = np.empty((len(sizes), TOKENS), np.uint32)
    for i in range(TOKENS if len(sizes) else 0):
        out[:, i] = np.minimum.reduceat(flat * _SCALE[i] + _SHIFT[i], starts) >> np.uint64(32)
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((np.arange(len(rows) + 1) * width).astype(np.int32)), pa.py_buffer(rows)])


def _matrix(column: pa.Array) -> np.ndarray:
    """The opposite of ``_binary`` for token rows."""
    at = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[at[0] : at[-1]].view(np.uint32).reshape(len(column), TOKENS)


def _sketches(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc", "n", "bytes", "print", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                flat, sizes = shingle_sets(texts, words)
                stops = np.cumsum(sizes)
                prints = [hashlib.blake2b(flat[b - n : b].tobytes(), digest_size=16).digest() for b, n in zip(stops, sizes, strict=True)]
                tokens = np.zeros((len(sizes), TOKENS), np.uint32)
                tokens[sizes > 0] = minwise_tokens(flat, sizes[sizes > 0])
                length = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), pa.array(sizes), length, pa.array(prints, pa.binary()), _binary(tokens)], names)
                done += len(texts)

    return run


def spanning_forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect all of ``0..n-1`` that links connect. ``linked(i, others)`` tells which
    of ``others`` link with ``i``; nothing that is already connected is asked for again."""
    rest, edges = np.arange(n), []
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = linked(i, rest)
            found = rest[hit].tolist()
            edges += [(i, j) for j in found]
            queue += found
            rest = rest[~hit]
    return edges


def _branches(node: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """``PICKS`` child nodes for each row: the positions depend on the node alone, so documents of
    one node choose alike; a child is the position and the document's token there."""
    rows = np.arange(len(node))
    children = np.empty((len(node), PICKS), np.uint64)
    step = None
    for k in range(PICKS):
        draw = mix(node + np.uint64(k + 1))
        at = (draw % np.uint64(TOKENS)).astype(np.int64)
        if k:
            at = np.where(at == step, (at + 1) % TOKENS, at)
        step = at
        children[:, k] = mix(mix(node ^ mix(at.astype(np.uint64) + np.uint64(77))) + tokens[rows, at])
    return children


def _grow(first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows ``(node, doc, tokens)`` one level further down; the first level starts all trees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = _matrix(batch.column("tokens"))
            if first:
                roots = [np.full(len(tokens), 1_000 + tree, np.uint64) for tree in range(TREES)]
            else:
                roots = [batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64)]
            for root in roots:
                for child in _branches(root, tokens).T:
                    yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(child).view(np.int64)), batch.column("doc"), batch.column("tokens")], ["node", "doc", "tokens"])

    return run


def _compare(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Candidate links within each node; rows must come sorted by node."""
    agree = int(np.ceil(TOKENS * (least - 4 * np.sqrt(least * (1 - least) / TOKENS))))

    def links(node: np.ndarray, doc: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        cut = np.flatnonzero(np.diff(node)) + 1
        starts, stops = np.r_[0, cut], np.r_[cut, len(node)]
        two = starts[stops - starts == 2]
        two = two[(tokens[two] == tokens[two + 1]).sum(1) >= agree]
        a, b = [doc[two]], [doc[two + 1]]
        for s, e in zip(starts[stops - starts > 2].tolist(), stops[stops - starts > 2].tolist(), strict=True):
            own = tokens[s:e]
            found = np.array(spanning_forest(e - s, lambda i, rest, own=own: (own[rest] == own[i]).sum(1) >= agree), np.int64).reshape(-1, 2)
            a.append(doc[s + found[:, 0]])
            b.append(doc[s + found[:, 1]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column("node").to_numpy(), batch.column("doc").to_numpy(), _matrix(batch.column("tokens"))]
            held = [np.concatenate(x) for x in zip(held, new, strict=True)] if held else new
            last = int(np.searchsorted(held[0], held[0][-1]))
            if last:
                yield links(*[x[:last] for x in held])
                held = [x[last:] for x in held]
        if held:
            yield links(*held)

    return run


def _candidates(sets: DataFrame, least: float, staging: Staging) -> DataFrame:
    """Links ``a``, ``b`` that connect all documents which may be similar."""
    shape = "node long, doc long, tokens binary"
    rows, found = sets.select("doc", "tokens").mapInArrow(_grow(True), shape), []
    for depth in range(DEPTH + 1):
        large = rows.groupBy("node").agg(F.count(F.lit(1)).alias("rows"), F.min("doc").alias("pivot")).where(F.col("rows") > NODE_ROWS)
        large = staging.write(large, "large-nodes")
        some = bool(large.take(1))
        small = rows.join(large.select("node"), "node", "left_anti") if some else rows
        small = small.repartition("node").sortWithinPartitions("node")
        found.append(staging.write(small.mapInArrow(_compare(least), "a long, b long"), "candidates"))
        if not some:
            break
        held = rows.join(large, "node")
        if depth == DEPTH:
            found.append(held.select(F.col("doc").alias("a"), F.col("pivot").alias("b")))
        else:
            rows = staging.write(held.select("node", "doc", "tokens").mapInArrow(_grow(False), shape), "branches")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


class SharedCounts:
    """Numbers of shingles that one set of a group shares with the others.

    Shingles that many of the sets hold are columns of a bit matrix, so near copies cost a few
    machine words a pair; for the others there are lists of the sets that hold them. A column is
    held by more than one set in 64, so the matrix is no larger than the sets themselves.
    """

    def __init__(self, flat: np.ndarray, sizes: np.ndarray):
        rows = np.repeat(np.arange(len(sizes)), sizes)
        _, ids, held = np.unique(flat, return_inverse=True, return_counts=True)
        common = held * 64 > len(sizes)
        column, often = np.cumsum(common) - 1, common[ids]
        self.bits = np.zeros((len(sizes), -(-int(common.sum()) // 64)), np.uint64)
        at = column[ids[often]]
        np.bitwise_or.at(self.bits, (rows[often], at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
        rare = ids[~often]
        self.holders = rows[~often][np.argsort(rare, kind="stable")]
        self.held = np.where(common, 0, held)
        self.begins = np.cumsum(self.held) - self.held
        self.own = np.split(rare, np.cumsum(np.bincount(rows[~often], minlength=len(sizes)))[:-1])

    def shared(self, i: int, others: np.ndarray) -> np.ndarray:
        """How many shingles set ``i`` shares with each of ``others``."""
        n = self.held[self.own[i]]
        at = np.arange(n.sum()) + np.repeat(self.begins[self.own[i]] - np.cumsum(n) + n, n)
        rare = np.bincount(self.holders[at], minlength=len(self.bits))
        return rare[others] + np.bitwise_count(self.bits[others] & self.bits[i]).sum(1, dtype=np.int64)


def _exact(words: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between documents of a table that hold on their full shingle sets."""

    def run(table: pa.Table) -> pa.Table:
        doc = table.column("doc").to_numpy()
        parts = [shingle_sets(texts, words) for chunk in table.column("text").chunks for texts in text_slices(chunk)]
        flat, sizes = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        counts = SharedCounts(flat, sizes)

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            both = counts.shared(i, rest)
            return 100 * both >= percent * (sizes[i] + sizes[rest] - both)

        found = np.array(spanning_forest(len(doc), linked), np.int64).reshape(-1, 2)
        return pa.table({"a": doc[found[:, 0]], "b": doc[found[:, 1]]})

    return run


def _confirmed(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links confirmed on full sets, for ``classes`` (node, component, bytes). A class of up to
    ``BLOCK_ROWS`` documents and ``BLOCK_BYTES`` of text is one group. A larger one is cut into
    blocks, and every two blocks of it meet in a group of their own."""
    blocks = F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("bytes") / BLOCK_BYTES)
    sizes = classes.groupBy("component").agg(F.ceil(blocks).cast("int").alias("blocks"))
    placed = classes.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.expr("filter(sequence(0, blocks - 1), x -> x != own)"))
    placed = placed.select(F.col("node").alias("doc"), "component", "own", F.explode(others).alias("other"))
    placed = placed.select("doc", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    # A merge join at every size: few copies would fit a broadcast, but what a job needs on a
    # sample should tell what it needs on the whole corpus.
    return docs.hint("merge").join(placed, "doc").groupBy("component", "x", "y").applyInArrow(_exact(words, percent), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_shingles`` (distinct shingles of ``words`` words),
    ``component_id`` (smallest id reachable over links, its own included) and ``kept`` (whether
    that is the document itself). Documents link if 100 x shared >= ``percent`` x all shingles
    of the two. Ids are integers.

    A null, empty or blank text has no shingles and links with nothing, and neither does a document
    without an id. Repeated rows of a document have equal results. Documents with equal
    sets are collapsed before anything else, so any number of copies costs one row. Other
    columns are ignored. An empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sketches = staging.write(texts.mapInArrow(_sketches(words), _ROW), "sketches")
    firsts = sketches.where("n > 0 AND doc IS NOT NULL").groupBy("print").agg(F.min(F.struct("doc", "bytes", "tokens")).alias("s")).select("print", "s.*")
    firsts = staging.write(firsts, "distinct-sets")
    classes = staging.write(connected_components(_candidates(firsts, percent / 100, staging), staging), "classes")
    lengths = firsts.select(F.col("doc").alias("node"), "bytes")
    links = _confirmed(texts, classes.join(lengths, "node"), words, percent)
    joined = connected_components(links, staging)
    owner = firsts.join(joined, firsts["doc"] == joined["node"], "left").select("print", F.coalesce("component", "doc").alias("component"))
    out = sketches.join(owner, "print", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.when((F.col("n") > 0) & F.col("doc").isNotNull(), F.col("component")).otherwise(F.col("doc")).alias("component_id")
    )
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
