"""Source tables: declared schemas and readers.

The warehouse extracts arrive as Parquet (one dataset per table). Reading them with a
declared schema keeps the job independent of writer quirks and lets Catalyst prune columns
and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PATIENT_STAYS = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("case_no", T.StringType()),
        T.StructField("admitted_at", T.TimestampNTZType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("bed_id", T.LongType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("located_at", T.StringType()),
    ]
)

SIGNALS = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("parameter_id", T.LongType()),
        T.StructField("text_id", T.LongType()),
        T.StructField("value", T.DecimalType(9, 2)),
    ]
)

CARE_UNITS = T.StructType(
    [T.StructField("unit_id", T.LongType()), T.StructField("label", T.StringType())]
)

CODE_TEXTS = T.StructType(
    [
        T.StructField("parameter_id", T.LongType()),
        T.StructField("text_id", T.LongType()),
        T.StructField("label", T.StringType()),
    ]
)

REGISTRY_DECISIONS = T.StructType(
    [T.StructField("patient_id", T.LongType()), T.StructField("decision", T.StringType())]
)

DECISION_EDITS = T.StructType(
    [
        T.StructField("edit_seq", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("field", T.StringType()),
        T.StructField("new_value", T.StringType()),
        T.StructField("edited_at", T.TimestampNTZType()),
        T.StructField("editor", T.StringType()),
    ]
)

SYNC_CURSORS = T.StructType(
    [T.StructField("entity", T.StringType()), T.StructField("synced_to", T.TimestampNTZType())]
)

SCHEMAS = {
    "patient_stays": PATIENT_STAYS,
    "signals": SIGNALS,
    "care_units": CARE_UNITS,
    "code_texts": CODE_TEXTS,
    "registry_decisions": REGISTRY_DECISIONS,
    "decision_edits": DECISION_EDITS,
    "sync_cursors": SYNC_CURSORS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema. A missing table fails the job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Sources:
    """The warehouse extracts one job works on. Any of them may be a streaming DataFrame."""

    stays: DataFrame
    signals: DataFrame
    units: DataFrame | None = None
    texts: DataFrame | None = None
    decisions: DataFrame | None = None
    edits: DataFrame | None = None
    cursors: DataFrame | None = None

    def with_(self, **changes) -> Sources:
        fields = dict(self.__dict__)
        fields.update(changes)
        return Sources(**fields)


def load_sources(spark: SparkSession, base_dir: str) -> Sources:
    """Lazily bind every extract under ``base_dir``; nothing is read until an action runs."""
    return Sources(
        stays=read_table(spark, base_dir, "patient_stays"),
        signals=read_table(spark, base_dir, "signals"),
        units=read_table(spark, base_dir, "care_units"),
        texts=read_table(spark, base_dir, "code_texts"),
        decisions=read_table(spark, base_dir, "registry_decisions"),
        edits=read_table(spark, base_dir, "decision_edits"),
        cursors=read_table(spark, base_dir, "sync_cursors"),
    )
