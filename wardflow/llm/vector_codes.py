"""Vectors as short codes: each is cut into parts, and each part named by its nearest codebook entry.

All arithmetic is exact. Components become integers, whose dot products come from float64 matrix
products over limbs so narrow that no sum leaves the exact range; equal inputs therefore give
equal codes on every machine and however the rows are dealt over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.staging import Staging

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Scaled components are held within this bound, so that errors of 2^13 dimensions fit 64 bits.
BOUND = 1 << 24
#: Parts into which the rows of one label are dealt for the join with the labels' sums.
SPREAD = 32
_CELLS = 1 << 21  # distances computed at once


def _limbs(a: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 arrays whose sum, each shifted by ``bits`` more, is the integer array ``a``."""
    out = []
    while len(a) and np.abs(a).max(initial=0) >> bits:
        out.append((a & ((1 << bits) - 1)).astype(np.float64))
        a = a >> bits
    return [*out, a.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 stacks of matrices, exact wherever the result fits 64 bits."""
    bits = (53 - int(a.shape[-1]).bit_length()) // 2
    out = np.zeros((*a.shape[:-1], b.shape[-1]), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            if bits * (i + j) < 64:
                out += (x @ y).astype(np.int64) << (bits * (i + j))
    return out


def nearest(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (the first of equals) and its squared distance, for ``parts``
    (part, row, position) and ``books`` (part, entry, position)."""
    squares = (books**2).sum(-1)[:, None, :] - 2 * exact_products(parts, books.transpose(0, 2, 1))
    index = squares.argmin(-1)
    return index, np.take_along_axis(squares, index[..., None], -1)[..., 0] + (parts**2).sum(-1)


def _integer_parts(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled vectors as (part, row, position), filled up with zeros to ``width`` components."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = np.zeros((len(vectors), width), np.int64)
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    flat[np.arange(width) < lengths[:, None]] = np.clip(scaled, -BOUND, BOUND).astype(np.int64)
    return flat.reshape(len(vectors), PARTS, width // PARTS).transpose(1, 0, 2)


def _slices(batches: Iterator[pa.RecordBatch], width: int, entries: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    rows = max(1, _CELLS // (PARTS * entries + width))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            yield piece, _integer_parts(piece.column("vector"), width)


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts they are nearest to; entries
    without parts stay. Each task sends one row of sums per number of the codebooks."""
    width = PARTS * books.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for _, parts in _slices(batches, width, books.shape[1]):
            index = nearest(parts, books)[0]
            for part, entries, sizes in zip(parts, index, total, strict=True):
                np.add.at(sizes[:, :-1], entries, part)
                sizes[:, -1] += np.bincount(entries, minlength=len(sizes))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "amount"])

    total = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), np.int64)
    for cell, amount in rows.select("vector").mapInArrow(sums, "cell long, amount long").groupBy("cell").sum("amount").collect():
        total[cell] = amount
    total = total.reshape(*books.shape[:2], books.shape[2] + 1)
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def compressed(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: its id, ``code`` (two hexadecimal digits per part), ``error`` (squared
    distance to what the code stands for), ``label_error`` (``error`` summed over the vectors of the
    same label; nulls are one label) and ``codebooks_sha256``.

    Each component is scaled by ``SCALE`` and floored. The codebooks start as the vectors with the
    ``ENTRIES`` smallest ids and are moved ``ROUNDS`` times to the means of their parts. Vectors
    that are null or hold null or non-finite components are left out; shorter ones count as filled
    up with zeros. Rows without an id are coded, but start a codebook only if ids run out. An
    empty table gives no rows. Other columns are ignored.
    """
    infinite = F.lit(float("inf"))
    finite = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < infinite), F.lit(False)))
    rows = vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")
    )
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    books = _integer_parts(first.column("vector").combine_chunks(), width)
    books = reduce(lambda b, _: _moved(rows, b), range(ROUNDS), books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, parts in _slices(batches, width, books.shape[1]):
            index, distance = nearest(parts, books)
            codes = [bytes(row).hex() for row in index.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("label"), pa.array(codes, pa.string()), pa.array(distance.sum(0))],
                names=["id", "label", "code", "error"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    out = Staging(vectors.sparkSession).write(
        rows.mapInArrow(coded, f"id {kinds['id']}, label {kinds['label']}, code string, error long"), "vector-codes"
    )
    # A label may hold most rows: its sum is copied to every part, and its rows are dealt over them.
    sums = out.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = out.withColumn("spread", F.pmod(F.xxhash64("code", "id"), F.lit(SPREAD)).cast("int"))
    joined = dealt.join(sums, dealt["label"].eqNullSafe(sums["of"]) & (dealt["spread"] == sums["part"]))
    return joined.select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
