"""Near copies, repeated passages and similar vectors against brute force, odd rows included."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from wardflow.llm import chosen_path, suffix_levels
from wardflow.llm.chosen_path import SharedCounts, near_duplicates
from wardflow.llm.components import connected_components
from wardflow.llm.staging import Staging
from wardflow.llm.suffix_levels import without_repeats
from wardflow.llm.vector_index import similar_vectors


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def made_up_texts(n=120):
    """Random texts, edited copies of them, and odd rows."""
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rnd.choices(words, k=rnd.randrange(1, 80))) for _ in range(n // 3)]
    for base in list(texts):
        for edits in (1, 4):
            copy = base.split(" ")
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    odd = [None, "", " \t\n", "one", "ONE", "one two", "a b c d", texts[0], texts[0].upper(), "x " * 5000]
    return list(enumerate(texts + odd))


@pytest.mark.parametrize(("node_rows", "block_bytes"), [(4096, 1 << 26), (8, 1 << 26), (4096, 300)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, node_rows, block_bytes):
    monkeypatch.setattr(chosen_path, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(chosen_path, "NODE_ROWS", node_rows)
    monkeypatch.setattr(chosen_path, "BLOCK_ROWS", node_rows // 2)
    rows, sets = made_up_texts(), {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = components(sets, links)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS component", "1 AS node")
    got = {r.doc_id: r for r in near_duplicates(df, words=3, percent=85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), c, c == i) for i, c in want.items()}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), Staging(spark))
    assert {r.node: r.component for r in got.collect()} == {i: 0 for i in range(201)} | {500: 500, 501: 500}


@pytest.mark.parametrize(("batches", "many"), [(1, 20_000), (4, 20_000), (1, 5), (4, 0)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, batches, many):
    monkeypatch.setattr(suffix_levels, "MANY", many)
    rnd = random.Random(9)
    parts = ["".join(rnd.choices("abcä ", k=rnd.randrange(20, 150))) for _ in range(25)]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(1, 6))) for _ in range(50)]
    rows = list(enumerate([*texts, None, "", "short", texts[3], "z" * 300, "z" * 120, parts[0] * 2]))
    seen, want = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen |= {*strings}
        want[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    out = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), batches)
    got = {r.doc_id: r for r in out.collect()}
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    assert all(r.n_bytes - sum(s.stop - s.start for s in r.spans) == len(r.kept) for r in got.values())


def test_similar_vectors_match_brute_force(spark):
    rnd = random.Random(2)
    base = [[rnd.gauss(0, 1) for _ in range(8)] for _ in range(60)]
    near = [[x + rnd.gauss(0, 0.15) for x in v] for v in base[:30] for _ in range(2)]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, base[0], base[0]]
    rows = list(enumerate(base + near + odd))
    usable = {i: v for i, v in rows if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True)) / math.hypot(*a) / math.hypot(*b)
    links = [(a, b) for a in usable for b in usable if a < b and cosine(usable[a], usable[b]) >= 0.9]
    count = dict.fromkeys(dict(rows), 0)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert {i: r.n_links for i, r in got.items()} == count
    assert {i: r.component_id for i, r in got.items()} == components(dict(rows), links)


def test_links_of_vectors_that_vary_in_few_dimensions(spark):
    rng = np.random.default_rng(5)
    scale = np.arange(1, 257) ** -0.8  # most of the variance lies in the first dimensions
    x = rng.normal(size=(3_000, 256)) * scale
    x = np.vstack([x, x[:500] + rng.normal(size=(500, 256)) * scale * 0.3])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    want = ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    got = {r.vec_id: r.n_links for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(want) > 1_000
    assert got == dict(enumerate(want))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert without_repeats(docs).count() == 0
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_shared_counts_equal_set_intersections():
    rng = np.random.default_rng(4)
    core = rng.integers(0, 1 << 60, 150, dtype=np.uint64)
    sets = [np.unique(np.r_[rng.choice(core, k, replace=False), rng.integers(0, 500, 20, dtype=np.uint64)]) for k in rng.integers(0, 150, 300)]
    sets += [sets[0], np.array([7], np.uint64), np.array([1 << 62], np.uint64)]
    counts = SharedCounts(np.concatenate(sets), np.array([len(s) for s in sets]))
    everyone = np.arange(len(sets))
    for i in (0, 5, 300, 301, 302):
        assert counts.shared(i, everyone).tolist() == [len(np.intersect1d(sets[i], other)) for other in sets]
