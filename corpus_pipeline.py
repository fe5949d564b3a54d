"""From raw documents to token ids: drop toxic texts, near copies and benchmark leaks, replace
personal data, encode.

Every stage takes ``(spark, docs, folder)`` with all documents its predecessor kept, and returns
a DataFrame; all but the last return the columns of documents. ``folder`` holds the tables that
a stage needs beside the documents: labels to learn toxicity from, and the benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import toxicity
from wardflow.llm.bpe import BpeVocabulary, bpe_encode
from wardflow.llm.chosen_path import near_duplicates
from wardflow.llm.decontamination import contaminated
from wardflow.llm.pseudonyms import pseudonymised
from wardflow.llm.queries import pseudonym_key, table
from wardflow.llm.staging import Staging

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a toxicity score below ``TOXIC``."""
    model = toxicity.train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity("text", model) < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.hint("merge").join(copies, "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    leaks = contaminated(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by linked pseudonyms; lengths in ``n_chars`` follow."""
    masked = pseudonymised(docs, pseudonym_key())
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text."""
    vocabulary = BpeVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = docs.select("doc_id", bpe_encode("text", vocabulary).alias("token_ids"))
    return ids.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written as Parquet and read again."""
    docs, staging = table(spark, folder, "documents"), Staging(spark)
    for name, stage in STAGES:
        docs = staging.write(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
