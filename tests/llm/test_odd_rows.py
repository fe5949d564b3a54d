"""Rows without ids, repeated rows and foreign columns in every operator and pipeline stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardflow.llm import queries

TEXT = "the quick brown fox jumps over the lazy dog while seven wizards brew coffee near an old mill by the river"
NAMES = "component node doc seed at level kept toxic quality item_id tokens ids a b runs spans stats shard slot size print first spread".split()


def written(spark, folder, name, rows, schema):
    df = spark.createDataFrame(rows, schema)
    df.select("*", *[F.lit("z").alias(n) for n in NAMES if n not in df.columns]).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables with nulls, repeats and columns named like the operators' own."""
    out = str(tmp_path_factory.mktemp("odd"))
    docs = [(1, TEXT, 10), (1, TEXT, 10), (2, TEXT, None), (None, TEXT, 3), (None, None, None), (4, None, 0), (5, "", 0), (6, "w " * 400_000, 1)]
    written(spark, out, "documents", docs, "doc_id long, text string, n_chars long")
    written(spark, out, "labels", [(1, 1, 0), (2, None, None), (None, 1, 1), (4, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    written(spark, out, "benchmark", [(1, "an item that no document holds at all"), (None, None), (3, "")], "item_id long, text string")
    vectors = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (None, [1.0, 0.1]), (4, [0.0, 0.0]), (5, []), (6, [1.0, 0.01])]
    written(spark, out, "embeddings", vectors, "vec_id long, embedding array<float>")
    written(spark, out, "pages", [(2, "u", "h"), (2, "u", "h"), (None, "u", "h"), (3, None, "h"), (None, None, None)], "page_id long, url string, html string")
    return out


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_copies_without_ids_stay_alone(spark, folder):
    got = found(queries.document_copies(spark, folder), "doc_id", "component_id", "kept")
    assert got == sorted([(1, 1, True)] * 2 + [(2, 1, False)] + [(None, None, True)] * 2 + [(i, i, True) for i in (4, 5, 6)], key=str)


def test_vectors_without_ids_stay_alone(spark, folder):
    got = found(queries.vector_copies(spark, folder), "vec_id", "n_links", "component_id", "kept")
    alone = [(i, 0, i, True) for i in (2, 4, 5, None)]
    assert got == sorted([(1, 2, 1, True)] * 2 + [(6, 2, 1, False)] + alone, key=str)


def test_pages_without_ids_have_records(spark, folder):
    got = found(queries.page_archives(spark, folder), "page_id", "record_type", "refers_to")
    assert got == sorted([(2, "response", None)] * 2 + [(3, "revisit", 2), (None, "revisit", 2), (None, "response", None)], key=str)


def test_repeats_in_texts_without_ids_stay(spark, folder):
    got = found(queries.repeated_passages(spark, folder), "doc_id", "n_removed")
    assert got == sorted([(1, 0), (1, 0), (2, len(TEXT)), (None, 0), (None, 0), (4, 0), (5, 0), (6, 0)], key=str)


@pytest.mark.parametrize("job", ["pseudonymous_documents", "token_digests", "balanced_shards", "toxicity_scores", "quality_scores"])
def test_every_row_has_a_result(spark, folder, job):
    assert [i for i, in found(getattr(queries, job)(spark, folder), "doc_id")] == [1, 1, 2, 4, 5, 6, None, None]


def test_stages_keep_clean_rows_and_columns(spark, folder):
    docs = queries.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        assert out.count() == (7 if name == "near copies" else 8), name
    assert corpus_pipeline.run(spark, folder).count() == 7
