"""Licence scans, vector codes and filter audits against plain recomputations of small tables."""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import numpy as np
import pytest

from wardflow.llm import filter_audit, licences, queries, vector_codes


def written(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


# -- licences --------------------------------------------------------------------------------


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        ("MIT", {"mit"}, 1.0),
        ("GPL-2.0-only WITH Classpath-exception-2.0", {"gpl"}, 0.5),
        ("gpl-3.0 or mit and mpl-2.0", {"gpl", "mit", "mpl"}, 0.6),
        ("(GPL-3.0 OR MIT) AND MPL-2.0", {"gpl", "mit", "mpl"}, 0.6),
        ("(GPL-3.0 OR MIT) AND LGPL-2.1+", {"gpl", "mit", "lgpl"}, 0.5),
        ("GPL-3.0 AND (MIT OR MPL-2.0)", {"gpl", "mit", "mpl"}, 0.3),
        ("Apache-2.0 */ int main", {"apache"}, 0.9),
        ("MIT see the file", {"mit"}, 1.0),
        ("Wonder-1.0", {"wonder-1.0"}, 0.0),
    ],
)
def test_expressions(text, labels, score):
    found = licences.evaluate(text)
    assert (found[0], round(found[1], 6)) == (labels, score)


@pytest.mark.parametrize("text", ["", "MIT OR", "(MIT", "AND MIT", "()", "((MIT) OR"])
def test_unfinished_expressions_have_no_value(text):
    assert licences.evaluate(text) is None


TEXTS = [
    "Released under the MIT License. And the mit, license again; MIT License is no match.",
    "Licensed under CC BY-NC 4.0. cc by cc by",
    "GNU General Public License\nApache License",
    "// SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0-only) AND BSD-3-Clause\nint x;",
    "commit license, permit licenses émit license",
    "word " * 200_000 + "mit license",
    "", None, "  \n", "license",
]


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted(
        (i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    )
    return len(words), len(places), *((places[0][0], places[-1][0]) if places else (None, None)), ",".join(sorted({p[1] for p in places}))


def test_places_equal_a_plain_search(spark, tmp_path):
    folder = written(spark, tmp_path, documents=(list(enumerate(TEXTS)), "doc_id long, text string"))
    got = {r["doc_id"]: r for r in queries.licence_scans(spark, folder).collect()}
    assert {i: tuple(r)[1:6] for i, r in got.items()} == {i: plain_places(t) for i, t in enumerate(TEXTS)}
    assert [got[i]["labels"] for i in range(4)] == ["mit", "cc-by,cc-by-nc", "apache,gpl", "apache,bsd,gpl"]
    assert [got[i]["score"] for i in (3, 6, 9)] == [0.9, 0.0, 0.0]


# -- vector codes ----------------------------------------------------------------------------


def test_products_are_exact():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(1 << 28), 1 << 28, (3, 5, 7)), rng.integers(-(1 << 28), 1 << 28, (3, 7, 4))
    expected = a.astype(object) @ b.astype(object)
    assert (vector_codes.exact_products(a, b).astype(object) == expected).all()


def plain_codes(rows):
    """The codes by integer arithmetic alone, one vector after the other."""
    kept = sorted((i, [int(np.floor(np.float64(x) * 256)) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    size = len(kept[0][1]) // 16
    cut = lambda v: [v[p * size : (p + 1) * size] for p in range(16)]
    books = [[cut(v)[p] for _, v, _ in kept[:64]] for p in range(16)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda v: [min(range(len(b)), key=lambda e: (distance(part, b[e]), e)) for part, b in zip(cut(v), books, strict=True)]
    for _ in range(2):
        chosen = [assign(v) for _, v, _ in kept]
        new = []
        for p in range(16):
            groups = [[cut(v)[p] for (_, v, _), c in zip(kept, chosen, strict=True) if c[p] == e] for e in range(len(books[p]))]
            new.append([[sum(x) // len(g) for x in zip(*g, strict=True)] if g else books[p][e] for e, g in enumerate(groups)])
        books = new
    out = {i: (assign(v), label) for i, v, label in kept}
    error = {i: sum(distance(part, books[p][out[i][0][p]]) for p, part in enumerate(cut(v))) for i, v, _ in kept}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {
        i: ("".join(f"{e:02x}" for e in code), error[i], sum(error[j] for j in out if out[j][1] == label), digest) for i, (code, label) in out.items()
    }


@pytest.mark.parametrize("n", [7, 300])
def test_codes_equal_plain_integers(spark, tmp_path, n):
    rng = np.random.default_rng(n)
    rows = [(i, [float(x) for x in rng.normal(size=32).astype(np.float32)], int(i % 3) if i % 4 else None) for i in range(n)]
    rows += [(n + i, rows[i % 5][1], 2) for i in range(5)]
    rows += [(-1, None, 1), (-2, [None] * 32, 1), (-3, [float("nan")] * 32, 1), (-4, [float("inf")] * 32, 1)]
    folder = written(spark, tmp_path, embeddings=(rows, "vec_id long, embedding array<float>, label int"))
    got = {r[0]: tuple(r)[1:] for r in queries.vector_codes(spark, folder).collect()}
    assert got == plain_codes(rows)


def test_codes_of_odd_vectors(spark, tmp_path):
    schema = "vec_id long, embedding array<double>, label string, code string, part int"
    rows = [(1, [1.0, 2.0], "a", "", 0), (1, [1.0, 2.0], "a", "", 0), (None, [1e300], None, "", 0), (3, [], None, "", 0)]
    folder = written(spark, tmp_path, embeddings=(rows, schema))
    assert sorted((r[0] or 0, r[2]) for r in queries.vector_codes(spark, folder).collect()) == [(0, 0), (1, 0), (1, 0), (3, 0)]
    assert vector_codes.compressed(spark.createDataFrame([], schema)).count() == 0


# -- filter audit ----------------------------------------------------------------------------


def plain_audit(docs, labels):
    """Every order of the filters applied to every document."""
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    fails = {}
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = (lang or "", {f for f, bad in zip("ABCDE", [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search("[#$%&*|]", text)),
            any(j < i and (other or "") == text for j, other, _ in docs),
        ], strict=True) if bad})
    out = {}
    for part in {p for p, _ in fails.values()}:
        own = {i: f for i, (p, f) in fails.items() if p == part}
        removed_by = {}
        for order in map("".join, permutations("ABCDE")):
            left = dict(own)
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left.items() if name in f]
                failing = sum(name in f for f in own.values())
                left = {i: f for i, f in left.items() if name not in f}
                removed_by[name] = removed_by.get(name, 0) + len(gone)
                out[part, order, step] = [
                    len(left), len(gone), failing - len(gone), sum(f == {name} for f in own.values()),
                    *(sum(marks.get(i, (0, 0))[k] for i in gone) for k in (0, 1)),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_audit_equals_every_order_applied(spark, tmp_path):
    many = " ".join(f"w{i}" for i in range(220))
    texts = [many, many, "same " * 300, many + " $", "SHOUT " * 90 + many, "short", "short", "short #", "", None, many.upper(), "SHOUT " * 90 + many]
    docs = [(i, t, [None, "", "en", "de"][i % 4] if i % 5 else "en") for i, t in enumerate(texts * 3)]
    labels = [(i, i % 2, None if i % 7 == 0 else int(i % 3 == 0)) for i in range(0, 30)]
    folder = written(
        spark, tmp_path, documents=([(*d, 0) for d in docs], "doc_id long, text string, lang string, part int"),
        labels=(labels, "doc_id long, quality int, toxic int"),
    )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in queries.filter_audit(spark, folder).collect()}
    assert got == plain_audit(docs, labels)


def test_audit_of_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "x", "en"), (None, "x", "en"), (1, "y", "en"), (None, "y", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(None, 1, 1), (1, 1, 1), (1, 1, 1)], "doc_id long, quality int, toxic int")
    counts = {r["fails"]: (r["n"], r["good"]) for r in filter_audit.failure_counts(docs, labels).collect() if r["n"]}
    assert counts == {16: (3, 1), 17: (1, 0)}
    assert filter_audit.filter_interactions(docs.where("false"), labels).count() == 0
