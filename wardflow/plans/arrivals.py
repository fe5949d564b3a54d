"""Syncs driven by arrival: each pass takes the rows that have arrived since the pass before.

A sync by event time misses rows that arrive later than its overlap. Here the cursor is the
arrival order (``src_seq``), so every row is read exactly once, however old its time is. The
cohort grows with the rows, and patients who join it get their whole history. The rows may come
from a warehouse snapshot (``arrival_pass``) or from a stream (``store_arrivals``).
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators import patient_state as P
from wardflow.operators import worklist as W
from wardflow.operators.cohort import cohort_criteria
from wardflow.plans import sync as S
from wardflow.presets import CohortRules, Preset
from wardflow.sources.store import Store
from wardflow.sources.tables import Sources

ID = "patient_id"
CRITERIA = T.StructType([T.StructField("criterion", T.StringType()), T.StructField(ID, T.LongType())])


def grow_cohort(store: Store, new: Sources, rules: CohortRules) -> DataFrame:
    """Add newly arrived rows to the stored criterion sets and return the patients who have now met
    all criteria and were not in the stored ``cohort`` yet. Criteria only grow, so nobody leaves."""
    sets = cohort_criteria(new.stays, new.signals, rules)
    met = reduce(DataFrame.unionByName, [ids.select(F.lit(name).alias("criterion"), ID) for name, ids in sets.items()])
    met = met.persist(StorageLevel.MEMORY_AND_DISK)
    with store.transaction() as tx:
        try:
            tx.merge_keys("criteria", CRITERIA, ID, met, lambda old: old.unionByName(met).distinct())
        finally:
            met.unpersist()
        complete = tx.added("criteria", CRITERIA).groupBy(ID).count().where(F.col("count") == len(sets)).select(ID)
        joined = complete.join(tx.read("cohort", S.MEMBERS), ID, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        if not joined.isEmpty():
            tx.append("cohort", joined)
        return joined


def store_arrivals(
    store: Store, new: Sources, seen: Sources, preset: Preset, *, cohort: DataFrame | None = None, entities: tuple[str, ...] | None = None
) -> None:
    """Merge newly arrived rows into the stored tables, as one commit.

    ``seen`` holds everything that has arrived so far, ``new`` rows included; it is read only for
    patients who have just joined the cohort. With a fixed ``cohort`` nobody joins.
    """
    entities = S.entities_of(preset) if entities is None else entities
    specs = [s for s in preset.series if s.name in entities]
    with store.transaction() as tx:
        new = new.with_(stays=S.without_erased(tx, new.stays), signals=S.without_erased(tx, new.signals))
        members = tx.read("cohort", S.MEMBERS) if cohort is None else cohort
        joined = grow_cohort(tx, new, preset.cohort) if cohort is None else None
        backfill = joined is not None and not joined.isEmpty()

        def stays_work() -> None:
            stays = new.stays.join(members, ID, "left_semi")
            if backfill:
                stays = stays.unionByName(seen.stays.join(joined, ID, "left_semi"))
            stays = stays.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if stays.isEmpty():
                    return
                if "patients" in entities:
                    S.store_patients(tx, stays)
                if "admissions" in entities:
                    S.store_admissions(tx, stays, S.read_lookups(tx, preset))
            finally:
                stays.unpersist()

        def series_work() -> None:
            rows = S.extract_series_set(new.signals, members, specs, {})
            if backfill:
                rows = rows.unionByName(S.extract_series_set(seen.signals, joined, specs, {}))
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                S.store_series(tx, rows, specs)
            finally:
                rows.unpersist()

        S.run_concurrently([stays_work] * ("patients" in entities or "admissions" in entities) + [series_work] * bool(specs))
        if joined is not None:
            joined.unpersist()
        if tx.exists("units"):
            S.update_orphans(tx, preset, S.read_lookups(tx, preset))


def arrival_pass(spark: SparkSession, store: Store, sources: Sources, preset: Preset) -> None:
    """Store what has arrived in ``sources`` since the last such pass. The arrival cursors are
    committed together with the data, so a pass that is repeated finds nothing new."""
    with store.transaction() as tx:
        before = tx.note("arrived", {})
        tables = {"stays": sources.stays, "signals": sources.signals}
        new = {n: df.where(F.col("src_seq") > before[n]) if n in before else df for n, df in tables.items()}
        newest = [df.agg(F.max("src_seq").alias("upto")).select(F.lit(n).alias("source"), "upto") for n, df in new.items()]
        upto = {r["source"]: r["upto"] for r in newest[0].unionByName(newest[1]).collect() if r["upto"] is not None}
        if upto:
            store_arrivals(tx, sources.with_(**new), sources, preset)
            tx.set_note("arrived", {**before, **upto})


# -- the live worklist ---------------------------------------------------------------------


def update_worklist(store: Store, new: Sources, preset: Preset) -> None:
    """Bring the patients' states and their ranks up to date with newly arrived rows. Neither earlier
    rows nor stored series are read, only the states in the buckets of the rows' patients."""
    with store.transaction() as tx:
        new = new.with_(stays=S.without_erased(tx, new.stays), signals=S.without_erased(tx, new.signals))
        ids = new.stays.select(ID).unionByName(new.signals.select(ID)).where(F.col(ID).isNotNull())
        touched = tx.merge_keys(
            "patient_state", P.STATE, ID, ids, lambda old: P.merge_states(old.unionByName(P.state_of(new.stays, new.signals, preset, old)))
        )
        if not touched:
            return
        cells = P.rank_cells(tx.added("patient_state", P.STATE), tx.bucket_of("patient_state", ID))
        if tx.exists("ranks"):
            tx.rewrite("ranks", P.CELLS, touched, lambda old: cells)
        else:
            tx.append("ranks", cells, partition_by="home")


def live_worklist(store: Store, decisions: DataFrame, preset: Preset) -> DataFrame:
    """The review worklist from the patients' states. Positions come from the ranks, so no two
    patients of different scores are compared."""
    latest = P.latest_values(store.read("patient_state", P.STATE))
    rows = W.attach_decisions(W.overview_rows(latest, S.read_lookups(store, preset), preset.as_of), decisions)
    return P.with_rank(rows, store.read("ranks", P.CELLS)).select(*W.WORKLIST_COLUMNS)


def live_counts(store: Store, decisions: DataFrame) -> DataFrame:
    """The review counts of the live worklist."""
    return W.decision_counts(W.attach_decisions(P.latest_values(store.read("patient_state", P.STATE)), decisions))
