"""Review decisions: reading them and applying edit events from the review screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.presets import DECISION_PENDING

ID = "patient_id"
DECISION_FIELD = "decision"


def load_decisions(decisions: DataFrame) -> DataFrame:
    """patient_id, decision, with NULL read as pending; every other value kept exactly."""
    return decisions.select(ID, F.coalesce(F.col("decision"), F.lit(DECISION_PENDING)).alias("decision"))


def counted_edits(edits: DataFrame) -> DataFrame:
    """Edits that change a decision: field exactly ``decision``; other fields are ignored."""
    return edits.where(F.col("field") == DECISION_FIELD)


def last_edit_per_patient(edits: DataFrame, seq: str = "edit_seq") -> DataFrame:
    """patient_id, decision of each patient's latest counted edit (largest ``seq``, whatever
    the browser time); NULL becomes pending. Every edit of a batch counts, not just the first."""
    w = Window.partitionBy(ID).orderBy(F.col(seq).desc())
    return (
        counted_edits(edits)
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .select(ID, F.coalesce(F.col("new_value"), F.lit(DECISION_PENDING)).alias("decision"))
    )


def apply_edits(decisions: DataFrame, edits: DataFrame, seq: str = "edit_seq") -> DataFrame:
    """Stored decisions with the edits applied. Only edited patients change; edits of
    patients unknown elsewhere are saved too."""
    latest = last_edit_per_patient(edits, seq)
    kept = load_decisions(decisions).join(latest.select(ID), ID, "left_anti")
    return kept.unionByName(latest)


def one_per_patient(changes: DataFrame, seq: str | None = None) -> DataFrame:
    """patient_id, decision of each patient's last row by ``seq`` (without it, the greatest text);
    a missing decision is pending."""
    decision = F.coalesce(F.col("decision"), F.lit(DECISION_PENDING))
    last = F.max_by(decision, F.col(seq)) if seq else F.max(decision)
    return changes.where(F.col(ID).isNotNull()).groupBy(ID).agg(last.alias("decision"))


def save_decisions(stored: DataFrame, changes: DataFrame, seq: str | None = None) -> DataFrame:
    """The stored decisions with ``changes`` (patient_id, decision) upserted by patient; a
    missing decision is saved as pending. Patients not in ``changes`` keep theirs, and one who is
    there twice gets the last row by ``seq``."""
    new = one_per_patient(changes, seq)
    kept = load_decisions(stored).join(new.select(ID), ID, "left_anti")
    return kept.unionByName(new)


def sets_by_editor(edits: DataFrame) -> DataFrame:
    """The decisions that each editor would save as one set, made from their edits: patient_id,
    decision, editor and ``saved``, the editor's largest ``edit_seq``, by which sets follow each other.
    A patient is in a set with the editor's last edit of them."""
    counted = counted_edits(edits)
    last = counted.groupBy("editor", ID).agg(F.max_by("new_value", "edit_seq").alias("decision"))
    saved = counted.groupBy(F.col("editor").alias("by")).agg(F.max("edit_seq").alias("saved"))
    return last.join(saved, F.col("editor").eqNullSafe(F.col("by"))).drop("by")


def decision_states(decisions: DataFrame, edits: DataFrame) -> DataFrame:
    """Every state a patient's decision has had: patient_id, version (0 before any edit),
    decision, the edit that opened the state (from_seq, changed_at, editor) and the one that
    ended it (to_seq, NULL for the current state). Edits count in ``edit_seq`` order; one that
    leaves the decision exactly as it is opens no state."""
    opened = ["edit_seq", "edited_at", "editor"]
    counted = counted_edits(edits).select(ID, F.coalesce("new_value", F.lit(DECISION_PENDING)).alias("decision"), *opened)
    stored = load_decisions(decisions)
    unseen = counted.select(ID).distinct().join(stored, ID, "left_anti").withColumn("decision", F.lit(DECISION_PENDING))
    taken = stored.unionByName(unseen).unionByName(counted, allowMissingColumns=True)
    by_arrival = Window.partitionBy(ID).orderBy(F.col("edit_seq").asc_nulls_first())
    before = F.lag("decision").over(by_arrival)
    states = taken.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("decision")))
    return states.select(
        ID,
        (F.row_number().over(by_arrival) - 1).cast("long").alias("version"),
        "decision",
        F.col("edit_seq").alias("from_seq"),
        F.col("edited_at").alias("changed_at"),
        "editor",
        F.lead("edit_seq").over(by_arrival).alias("to_seq"),
    )
