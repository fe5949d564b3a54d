"""Ready-to-run corpus jobs: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds Parquet tables: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import chosen_path, quality, toxicity
from wardflow.llm.bpe import BpeVocabulary, bpe_decode, bpe_encode
from wardflow.llm.decontamination import contaminated
from wardflow.llm.filter_audit import filter_interactions
from wardflow.llm.licences import licences
from wardflow.llm.pseudonyms import pseudonymised
from wardflow.llm.resharding import ROW_BYTES, reshard
from wardflow.llm.staging import Staging, new_folder
from wardflow.llm.suffix_levels import without_repeats
from wardflow.llm.vector_codes import compressed
from wardflow.llm.vector_index import similar_vectors
from wardflow.llm.warc import read_archives, write_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, similarity of 0.85 and more."""
    return chosen_path.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into web archives, read them back and list the verified records."""
    written = write_archives(table(spark, folder, "pages"), new_folder(spark, "archives"))
    return read_archives(Staging(spark).write(written, "archive-names"), payload=False).drop("payload")


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return the digests of both."""
    vocabulary = BpeVocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = table(spark, folder, "documents").select("doc_id", bpe_encode("text", vocabulary).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe_decode("ids", vocabulary).cast("binary"), 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Move all documents from 32 shards by id hash to 40 shards of equal bytes."""
    docs = table(spark, folder, "documents")
    out = reshard(docs, F.pmod(F.xxhash64("doc_id"), F.lit(32)), 40)
    text = F.coalesce("text", F.lit(""))
    return out.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _scored(rows: DataFrame, held_out: Column) -> DataFrame:
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs, held_out = table(spark, folder, "documents"), _held_out(4, 2)
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    return _scored(docs.select("doc_id", toxicity.toxicity("text", model).alias("score")), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs, held_out = table(spark, folder, "documents"), _held_out(5, 0)
    stats = Staging(spark).write(docs.select("doc_id", quality.text_statistics("text").alias("stats")), "statistics")
    model = quality.train(stats.join(table(spark, folder, "labels").where(~held_out).select("doc_id", "quality"), "doc_id"))
    return _scored(stats.select("doc_id", quality.quality("stats", model).alias("score")), held_out)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found inside a document."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def pseudonym_key() -> str:
    """The secret key of the pseudonyms: ``PSEUDONYM_KEY`` from the environment or, without it, a new
    random one, whose pseudonyms are linked within this run only."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)


def pseudonymous_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with the personal data in their texts replaced by linked pseudonyms."""
    return pseudonymised(table(spark, folder, "documents"), key or pseudonym_key(), count_col="n_replaced").select("doc_id", "text", "n_replaced")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 50 bytes and more that earlier documents hold."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings: cosine of 0.9 and more."""
    return similar_vectors(table(spark, folder, "embeddings"), least=0.9)


def licence_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifier tags of every document."""
    return table(spark, folder, "documents").select("doc_id", licences("text").alias("found")).select("doc_id", "found.*")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as codes of 16 parts, with the error of each and of its label."""
    return compressed(table(spark, folder, "embeddings"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five common text filters remove, per language and in all 120 orders."""
    return filter_interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))
