"""Find benchmark items inside documents, however long the documents are.

An item is in a document if at least ``CONTAINED`` of the item's word shingles are. The search
goes by MinHash sketches of the items, partitioned by size: of a small item every shingle counts,
of a larger one the ``SKETCH`` shingles with the smallest hashes, of which a document that holds
the item has nearly its containment. Candidates are verified on all of the item's shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.shingles import shingle_hashes, shingle_sets, text_slices

WORDS = 5
CONTAINED = 0.8
SKETCH = 16
#: Sketch shingles that a candidate must hold; an item with containment 0.8 has fewer in one
#: case of 40,000.
ENOUGH = 6
#: Bytes of items that travel to the tasks at once; more items take more passes.
BLOCK_BYTES = 8 << 20


class ItemSketches:
    """A block of items: their full sets of shingles of ``words`` words and an index over their
    sketches."""

    def __init__(self, ids: pa.Array, texts: pa.Array, words: int = WORDS):
        self.ids, self.words = ids.to_pylist(), words
        flat, self.sizes = shingle_sets(texts, words)
        self.sets = np.split(flat, np.cumsum(self.sizes)[:-1]) if len(self.sizes) else []
        sketches = [s[:SKETCH] for s in self.sets]
        self.enough = np.where(self.sizes > SKETCH, ENOUGH, np.ceil(CONTAINED * self.sizes - 1e-9))
        hashes = np.concatenate([*sketches, np.zeros(0, np.uint64)])
        items = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], items[order]

    def search(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """``(text, item, shared shingles)`` for every item held by one of ``texts``."""
        hashes, counts = shingle_hashes(texts, self.words)
        if not len(hashes) or not len(self.hashes):
            return []
        hit = np.flatnonzero(self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes)
        stops = np.cumsum(counts)
        text = np.searchsorted(stops, hit, side="right")
        found = np.unique(np.rec.fromarrays([text, hashes[hit]], names="text,hash"))
        first, last = np.searchsorted(self.hashes, found["hash"], "left"), np.searchsorted(self.hashes, found["hash"], "right")
        items = self.items[np.concatenate([np.arange(a, b) for a, b in zip(first, last, strict=True)] or [np.zeros(0, int)])]
        pairs, n = np.unique(np.column_stack([np.repeat(found["text"], last - first), items]), axis=0, return_counts=True)
        out = []
        for t, i in pairs[n >= self.enough[pairs[:, 1]]].tolist() if len(pairs) else ():
            shared = int(np.isin(self.sets[i], hashes[stops[t] - counts[t] : stops[t]]).sum())
            if shared >= CONTAINED * self.sizes[i] - 1e-9:
                out.append((t, i, shared))
        return out


def by_length(ids: pa.Array, texts: pa.Array) -> list[ItemSketches]:
    """The items' sketches. An item of fewer than ``WORDS`` words is one shingle of its own length, so
    that it is found inside longer texts too."""
    words = np.minimum(shingle_hashes(texts, 1)[1], WORDS)
    return [ItemSketches(ids.filter(pa.array(words == n)), texts.filter(pa.array(words == n)), int(n)) for n in np.unique(words) if n]


def _search(sketches: list[ItemSketches]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                for items in sketches:
                    found = items.search(texts)
                    docs = batch.column(0).slice(done, len(texts)).take(pa.array([t for t, _, _ in found], pa.int64()))
                    held = pa.array([items.ids[i] for _, i, _ in found], pa.int64())
                    shared = pa.array([float(s) / float(items.sizes[i]) for _, i, s in found], pa.float64())
                    yield pa.RecordBatch.from_arrays([docs, held, shared], ["doc_id", "item_id", "containment"])
                done += len(texts)

    return run


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every benchmark item inside a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; ids are integers, other columns
    are ignored. Null, empty and blank texts hold nothing and are held by nothing. Repeated rows
    of the benchmark count once. Case is ignored in every script. An item of fewer than ``WORDS`` words
    is found where all its words follow each other. An empty table gives no rows. The benchmark goes
    to the tasks in blocks of about ``BLOCK_BYTES``.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.lower("text").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    docs, out = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")), None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item_id", "text").toArrow()
        sketches = by_length(rows.column("item_id").combine_chunks(), rows.column("text").combine_chunks())
        found = docs.mapInArrow(_search(sketches), "doc_id long, item_id long, containment double")
        out = found if out is None else out.unionByName(found)
    return out
