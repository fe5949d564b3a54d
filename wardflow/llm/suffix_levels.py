"""Find byte strings that earlier documents hold too, with a family of suffix arrays.

A suffix array here is a table of suffixes in the order of their beginnings. It is sparse: of
every ``LENGTH`` bytes in a row it holds at least one suffix, chosen by content alone (the
smallest hash of ``SEED`` bytes), so equal strings are represented by equal suffixes. Each entry
stands for a stretch of text: all strings of ``LENGTH`` bytes that chose this suffix.

Documents come in batches of rising ids. A batch is scanned together with the existing levels in
suffix order; levels of equal size merge, so that a document is rewritten a logarithmic number
of times. Equal stretches are settled by the scan. Where only the beginnings agree, the scan
returns both stretches, and their bytes are compared at the end.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardflow.llm.shingles import mix, prefix_sums, text_bytes, text_slices
from wardflow.llm.staging import Staging

LENGTH = 50
SEED = 16
_INDEX = np.uint64((1 << 32) - 1)
#: A stretch's place in its text is one number: its start times this, plus its strings less one.
_RUN = 64
#: Open stretches of one seed that are compared in one task's memory, at some KB each. The strings
#: of seeds with more are compared by hash in all tasks.
MANY = 20_000
#: Parts into which the documents that hold one string are dealt.
PARTS = 32


def stretches(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Entries of all texts: hash of the suffix's first bytes, hash of the stretch, the text's
    number, the first string's start in the text, and the number of strings less one. Together
    the entries cover every string of ``LENGTH`` bytes once."""
    data, offsets = text_bytes(texts)
    n, window = len(data), LENGTH - SEED + 1
    if n < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums, down = prefix_sums(data)
    seeds = mix((sums[SEED:] - sums[:-SEED]) * down[: n - SEED + 1])
    least, width = (seeds & ~_INDEX) | np.arange(len(seeds), dtype=np.uint64), 1
    while width < window:  # the smallest of 2, 4, 8 ... seeds from each place on
        step = min(width, window - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    chosen = (least & _INDEX).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    starts = np.flatnonzero(text[: n - LENGTH + 1] == text[LENGTH - 1 :])
    chosen, text = chosen[starts], text[starts]
    cut = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])]) if len(starts) else starts
    first, last = starts[cut], starts[np.r_[cut[1:], len(starts)] - 1] if len(cut) else starts
    whole = mix((sums[last + LENGTH] - sums[first]) * down[first] + (last - first).astype(np.uint64))
    return seeds[chosen[cut]], whole, text[cut], first - offsets[text[cut]], last - first


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in text_slices(batch.column(1)):
            seed, whole, text, start, more = stretches(texts)
            docs = batch.column(0).slice(done, len(texts)).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([_long(seed), _long(whole), docs, pa.array(start * _RUN + more)], ["seed", "whole", "doc", "at"])
            done += len(texts)


def _free_shuffles(spark: SparkSession) -> None:
    """Let Spark remove shuffle files of finished steps now: it does so once the driver's garbage
    is collected. The first round frees what Python holds of the plans, the second the plans."""
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)


class SuffixLevels:
    """Levels of suffix entries, each the first of its stretch, with the number of batches they
    hold. ``add`` takes batches in the order of their document ids."""

    def __init__(self, staging: Staging):
        self.staging = staging
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, docs: DataFrame, last: bool = False) -> DataFrame:
        """Scan a batch (``doc``, ``text``) with all levels. Returns entries with ``repeat`` true if
        an earlier document has the same stretch, and false if its bytes must be compared with
        those of entries of the same ``seed``. The ``last`` batch joins no level."""
        shape = "seed long, whole long, doc long, at long"
        rows = docs.mapInArrow(_entries, shape).withColumn("level", F.lit(-1))
        for i, (_, level) in enumerate(self.levels):
            rows = rows.unionByName(level.withColumn("level", F.lit(i)))
        same = Window.partitionBy("seed", "whole").orderBy("doc", "at")
        seed = Window.partitionBy("seed")
        rows = rows.repartition("seed").withColumn("first", F.first("doc").over(same)).withColumn("place", F.row_number().over(same))
        rows = rows.withColumn("mixed", F.min("whole").over(seed) != F.max("whole").over(seed))
        repeat = F.col("doc") > F.col("first")
        found = repeat | F.col("mixed")
        if last:
            out = self.staging.write(rows.where(found).select("seed", "doc", "at", repeat.alias("repeat")), "suffix-matches")
        else:
            size = 1
            while self.levels and self.levels[-1][0] == size:
                self.levels.pop()  # its files stay: they hold the matches of its batches too
                size *= 2
            kept = (F.col("place") == 1) & ((F.col("level") == -1) | (F.col("level") >= len(self.levels)))
            scan = self.staging.write(rows.where(found | kept).select("seed", "whole", "doc", "at", repeat.alias("repeat"), found.alias("found"), kept.alias("kept")), "suffix-level")
            self.levels.append((size, scan.where("kept").select("seed", "whole", "doc", "at")))
            out = scan.where("found").select("seed", "doc", "at", "repeat")
        return out


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of open stretches, from rows ``(doc, text, open)``."""
    for batch in batches:
        for i in range(batch.num_rows):
            doc, text, rows = (batch.column(k)[i] for k in range(3))
            text = text.as_py().encode()
            seed, start, more = rows.values.field(0), *np.divmod(rows.values.field(1).to_numpy(), _RUN)
            cut = [text[s : s + m + LENGTH] for s, m in zip(start.tolist(), more.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([seed, pa.array([doc.as_py()] * len(cut), pa.int64()), pa.array(start), pa.array(cut, pa.binary())], ["seed", "doc", "start", "bytes"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that an entry of the same seed and a smaller document holds, from rows
    sorted by seed."""

    def runs(table: pa.Table) -> pa.RecordBatch:
        seed, doc, start = (table.column(k).to_numpy() for k in range(3))
        data, offsets = text_bytes(table.column(3).combine_chunks())
        sums, down = prefix_sums(data)
        count = np.diff(offsets) - LENGTH + 1
        row = np.repeat(np.arange(len(count)), count)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = offsets[row] + inside
        value = mix((sums[at + LENGTH] - sums[at]) * down[at]) ^ mix(seed[row].view(np.uint64))
        order = np.lexsort((doc[row], value))
        new = np.r_[True, value[order][1:] != value[order][:-1]]
        first = doc[row][order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        hit = np.zeros(len(row), bool)
        hit[order] = doc[row][order] > first
        at = np.flatnonzero(hit)
        cut = np.r_[True, (np.diff(at) != 1) | (np.diff(row[at]) != 0)] if len(at) else np.zeros(0, bool)
        begin, end = at[cut], at[np.r_[np.flatnonzero(cut)[1:], len(at)] - 1] if len(at) else at
        return pa.RecordBatch.from_arrays([pa.array(doc[row[begin]]), pa.array((start[row[begin]] + inside[begin]) * _RUN + end - begin)], ["doc", "at"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            seeds = batch.column(0).to_numpy()
            last = int(np.searchsorted(seeds, seeds[-1]))
            if last or held and held[-1].column(0)[-1].as_py() != seeds[0]:
                yield runs(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
    if held:
        yield runs(pa.Table.from_batches(held))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every string in open stretches, from rows ``(doc, text, open)``."""
    for batch in batches:
        for i in range(batch.num_rows):
            doc, text, rows = (batch.column(k)[i] for k in range(3))
            sums, down = prefix_sums(np.frombuffer(text.as_py().encode(), np.uint8))
            seed, (start, more) = rows.values.field(0).to_numpy(), np.divmod(rows.values.field(1).to_numpy(), _RUN)
            count = more + 1
            at = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            value = mix((sums[at + LENGTH] - sums[at]) * down[at])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(seed, count)), _long(value), pa.array(np.full(len(at), doc.as_py())), pa.array(at * _RUN)], ["seed", "value", "doc", "at"])


def _held_before(strings: DataFrame) -> DataFrame:
    """Those strings that a smaller document holds too."""
    first = strings.groupBy("seed", "value").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("last > first")
    first = first.select("seed", "value", "first", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    dealt = strings.withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(PARTS)).cast("int"))
    return dealt.join(first.hint("merge"), ["seed", "value", "part"]).where("doc > first").select("doc", "at")


def _remove() -> Callable[[Iterator[tuple[pa.Array, ...]]], Iterator[pa.Array]]:
    def remove(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, removed in columns:
            spans, kept = [], []
            for text, runs in zip(texts, removed, strict=True):
                data, own = (text.as_py() or "").encode(), []
                if runs.is_valid:
                    start, more = np.divmod(runs.values.to_numpy(), _RUN)
                    stop = start + more + LENGTH
                    order = np.argsort(start, kind="stable")
                    start, stop = start[order], np.maximum.accumulate(stop[order])
                    cut = np.flatnonzero(np.r_[True, start[1:] > stop[:-1]])
                    own = list(zip(start[cut].tolist(), stop[np.r_[cut[1:], len(stop)] - 1].tolist(), strict=True))
                edges = [0, *(x for span in own for x in span), len(data)]
                spans.append([{"start": a, "stop": b} for a, b in own])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.StructArray.from_arrays([pa.array(spans, kind), pa.array(kept, pa.binary())], ["spans", "kept"])

    remove.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return remove


def without_repeats(docs: DataFrame, batches: int = 2) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (maximal runs of removed bytes) and ``kept`` (the bytes that
    stay) of every document. Removed is each byte of a string of ``LENGTH`` bytes that also
    starts in a document with a smaller id; all strings are judged on the texts as given.

    ``docs`` has doc_id (integer) and text, of which the UTF-8 bytes count; other columns are
    ignored. Null, empty and shorter texts lose nothing, and neither do texts without an id.
    Repeats within one document stay, and repeated rows of a document have equal results. ``batches`` is the number of steps in which the index grows.
    """
    staging = Staging(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    bounds = docs.approxQuantile("doc", [k / batches for k in range(1, batches)], 0.01) if batches > 1 else []
    levels, found = SuffixLevels(staging), None
    for low, high in zip([None, *bounds], [*bounds, None], strict=True):
        batch = docs.where(_between(low, high))
        matches = levels.add(batch, last=high is None)
        _free_shuffles(docs.sparkSession)
        found = matches if found is None else found.unionByName(matches)
    compare = found.where("not repeat").select("seed", "doc", "at")
    many = F.broadcast(staging.write(compare.groupBy("seed").count().where(F.col("count") > MANY).select("seed"), "suffix-seeds"))
    _free_shuffles(docs.sparkSession)
    cut = _with_texts(docs, compare.join(many, "seed", "left_anti")).mapInArrow(_cut_out, "seed long, doc long, start long, bytes binary")
    few = staging.write(cut.repartition("seed").sortWithinPartitions("seed").mapInArrow(_compare, "doc long, at long"), "suffix-runs")
    _free_shuffles(docs.sparkSession)
    strings = _with_texts(docs, compare.join(many, "seed", "left_semi")).mapInArrow(_strings, "seed long, value long, doc long, at long")
    more = staging.write(_held_before(strings), "suffix-strings")
    _free_shuffles(docs.sparkSession)
    runs = found.where("repeat").select("doc", "at").unionByName(few).unionByName(more)
    removed = runs.groupBy("doc").agg(F.collect_list("at").alias("runs"))
    remove = F.arrow_udf(_remove(), "spans array<struct<start:long,stop:long>>, kept binary")
    out = docs.join(removed, "doc", "left").select("doc", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), remove("text", "runs").alias("x"))
    return out.select(F.col("doc").alias("doc_id"), "n_bytes", "x.spans", "x.kept")


def _with_texts(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """``doc``, ``text`` and ``open``, the document's entries, of documents that have any."""
    places = entries.select("doc", F.struct("seed", "at").alias("s")).groupBy("doc").agg(F.collect_set("s").alias("open"))
    return docs.join(places, "doc").select("doc", "text", "open")


def _between(low: float | None, high: float | None) -> Column:
    """Ids above ``low`` and up to ``high``; null stands for no bound."""
    above = F.col("doc").isNotNull() if low is None else F.col("doc") > int(low)
    return above if high is None else above & (F.col("doc") <= int(high))
