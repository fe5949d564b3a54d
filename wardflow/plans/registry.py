"""Upkeep of a registry store between syncs: saved decisions, released admissions, exports that say
only what changed, changes of the worklist, and the erasure of patients.

Each function is one commit of the store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.labels import age_years
from wardflow.functions.times import seconds_between
from wardflow.operators import patient_state as P
from wardflow.operators.cohort import spread_over_time
from wardflow.operators.decisions import one_per_patient, save_decisions
from wardflow.operators.latest import latest_coded
from wardflow.operators.merge import last_per_key, new_keys_only
from wardflow.plans import sync as S
from wardflow.presets import Preset
from wardflow.sources.store import Store

ID = "patient_id"

# -- decisions -------------------------------------------------------------------------------


def store_decisions(store: Store, changes: DataFrame, seq: str | None = None) -> None:
    """Save a set of decisions (patient_id, decision). Only its own patients change, and if another
    reviewer has saved meanwhile, the set is applied to what they saved. Of several rows of a
    patient, the last by ``seq`` counts."""
    changes = one_per_patient(changes, seq).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.change(lambda tx: tx.merge_keys("decisions", S.DECISIONS, ID, changes, lambda old: save_decisions(old, changes)))
    finally:
        changes.unpersist()


# -- quarantine ------------------------------------------------------------------------------


def release_quarantined(store: Store, preset: Preset) -> DataFrame:
    """Store the quarantined admissions whose unit and status have a label by now, and return every
    admission that was in quarantine with ``released``. A stored row that arrived later stays."""
    with store.transaction() as tx:
        waiting = tx.read("admissions_quarantine", S.QUARANTINE).drop("reason")
        checked = S.orphan_reasons(waiting, S.read_lookups(tx, preset))
        free = checked.where("reason = ''").drop("reason").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not free.isEmpty():
                merged = lambda old: last_per_key(old.unionByName(free), S.ADMISSION_KEY)
                tx.merge_keys("admissions", S.ADMISSIONS, ID, free, merged)
                tx.replace("admissions_quarantine", checked.where("reason <> ''").select(*S.QUARANTINE.fieldNames()))
        finally:
            free.unpersist()
    return checked.select(*S.ADMISSIONS.fieldNames(), (F.col("reason") == "").alias("released"))


# -- exports ---------------------------------------------------------------------------------


def export_rows(patients: DataFrame, scores: DataFrame, key: str, preset: Preset) -> DataFrame:
    """The stored ``scores`` of ``patients`` as subject (a keyed digest), age, seconds_in (since the
    patient's first score) and score, so that nothing names a patient. A patient without scores has
    one row without a score."""
    subjects = patients.join(scores.groupBy(ID).agg(F.min("ts").alias("first_at")), ID, "left").select(
        ID,
        F.sha2(F.concat(F.lit(key), F.col(ID).cast("string")).cast("binary"), 256).alias("subject"),
        age_years("birth_date", preset.as_of).alias("age"),
        "first_at",
    )
    scored = spread_over_time(scores, subjects, how="inner").select(
        "subject", "age", seconds_between("first_at", "ts").alias("seconds_in"), F.col("value").alias("score")
    )
    unscored = subjects.where("first_at IS NULL").select(
        "subject", "age", F.lit(None).cast("long").alias("seconds_in"), F.lit(None).cast("double").alias("score")
    )
    return scored.unionByName(unscored)


def publish_export(store: Store, export: DataFrame) -> DataFrame:
    """Keep ``export`` for the next comparison and return what it changes about the last one: action
    (add, change or remove), subject, seconds_in, age, score. Applied to the last export, these rows
    give the new one; equal rows are left out."""
    with store.transaction() as tx:
        last = tx.read("export", export.schema)
        tx.replace("export", export)
        now, row = tx.read("export", export.schema), F.struct("age", "score")
        side = lambda df, name: df.select("subject", "seconds_in", F.lit(name).alias("side"), row.alias("row"))
        of = lambda name: F.max(F.when(F.col("side") == name, F.col("row"))).alias(name)
        both = side(last, "old").unionByName(side(now, "new")).groupBy("subject", "seconds_in").agg(of("old"), of("new"))
        action = F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "remove").otherwise("change")
        changes = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(action.alias("action"), "subject", "seconds_in", "new.age", "new.score")
        tx.replace("export_update", changes)
    return store.read("export_update", changes.schema)


# -- changes of the worklist -----------------------------------------------------------------


def changed_patients(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Patients who are only in the ``new`` overview (change is ``new``) or differ in one of ``columns``
    (``changed``), with the old and new value of each. NULL equals NULL."""
    before = old.select(F.col(ID).alias("__id"), *(F.col(c).alias(f"old_{c}") for c in columns))
    both = new.select(ID, *(F.col(c).alias(f"new_{c}") for c in columns)).join(before, F.col(ID) == F.col("__id"), "left")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("__id").isNull(), "new").when(~same, "changed").alias("change")
    return both.select(ID, change, *(f"{when}_{c}" for c in columns for when in ("old", "new"))).where("change IS NOT NULL")


# -- erasure ---------------------------------------------------------------------------------


def refusing_patients(store: Store, code: int) -> DataFrame:
    """Stored patients whose newest general consent has the refusing ``code``."""
    newest = latest_coded(store.read("general_consents", S.CODED_SERIES), "ts", "text_id")
    return newest.where(F.col("text_id") == code).select(ID)


def erase_patients(store: Store, patients: DataFrame) -> tuple[dict[str, int], list[str]]:
    """Remove ``patients`` from every stored table and keep them on a list that all syncs respect.

    Returns the rows removed per table, and folders with earlier versions of the tables that this
    process did not write and which therefore have to be deleted by their owner. Of a partitioned
    table only the partitions that hold such a patient are rewritten.
    """
    ids = patients.select(ID).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    removed, erased = {}, store.read(S.ERASED, S.MEMBERS)
    try:
        with store.transaction() as tx:
            tables = [t for t in tx.tables() if t != S.ERASED and ID in tx.columns(t)]
            tx.append(S.ERASED, new_keys_only(ids, erased, [ID]))
            for name in tables:
                removed[name] = tx.remove(name, ids, ID)
            if removed.get("patient_state"):
                cells = P.rank_cells(tx.read("patient_state", P.STATE), tx.bucket_of("patient_state", ID))
                tx.replace("ranks", cells, partition_by="home")
        return removed, store.purge([n for n in tables if removed[n]])
    finally:
        ids.unpersist()
