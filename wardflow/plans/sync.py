"""Replication of the cohort's records into the registry store.

One pass: select the cohort, then for every stored entity extract its rows (incrementally
where it has a cursor), merge them with the entity's conflict rule, and only then advance its
cursor. All of it is one commit of the store: readers see the tables of the last whole pass until
the new one is complete, and a pass that stops half-way leaves no trace. The merge rules make a
replay harmless too (insert-if-absent adds nothing twice; the upsert finds nothing to change).

A pass writes what it changes: new rows of the series, the buckets of changed admissions, and
those lines of the orphan report that new rows or newly labelled codes touch.

Choices that differ from a naive replication job:

* The cursor only moves forward and only when rows with a time were fetched; a failed fetch
  raises instead of moving it.
* Patients who join the cohort later are backfilled with their whole history (``backfill``);
  the members of each entity are recorded together with its cursor.
* Admissions whose unit or status has no label are handled by ``on_orphan``: ``"error"``
  stops the pass, ``"quarantine"`` puts them aside with a reason, ``"keep"`` stores them and
  reports them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.times import cut_datetime, month_start, ntz_literal
from wardflow.operators.cohort import select_cohort, spread_over_time
from wardflow.operators.lookups import code_lookup, refresh_lookup, static_lookup, unit_lookup
from wardflow.operators.merge import find_orphans, first_per_key, insert_if_absent, last_per_key, new_keys_only, present_keys
from wardflow.operators.shape import admission_rows, conform, demographic_rows, plain_number, split_signals, stored_series_form
from wardflow.operators.worklist import StoredTables
from wardflow.presets import Preset, SeriesSpec
from wardflow.sources.store import Store
from wardflow.sources.tables import PATIENT_STAYS, Sources

ID = "patient_id"
_L, _S, _D, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


PATIENTS = _schema(("patient_id", _L), ("birth_date", T.DateType()), ("last_name", _S), ("first_name", _S), ("src_seq", _L))
ADMISSIONS = _schema(
    ("patient_id", _L), ("admitted_at", _TS), ("case_no", _S), ("unit_id", _L), ("bed_id", _L),
    ("status_id", _L), ("located_at", _TS), ("src_seq", _L),
)
QUARANTINE = T.StructType(ADMISSIONS.fields + [T.StructField("reason", _S)])
CODED_SERIES = _schema(("patient_id", _L), ("ts", _TS), ("text_id", _L), ("src_seq", _L))
NUMBER_SERIES = _schema(("patient_id", _L), ("ts", _TS), ("value", _D), ("src_seq", _L))
CURSORS = _schema(("entity", _S), ("synced_to", _TS))
ORPHANS = _schema(("entity", _S), ("patient_id", _L), ("ts", _TS), ("ref", _S), ("code", _L))
RESULT = _schema(("entity", _S), ("fetched", _L), ("written", _L), ("synced_to", _TS))
DECISIONS = _schema(("patient_id", _L), ("decision", _S))
MEMBERS = _schema(("patient_id", _L))

#: Patients who were erased and whom no sync may store again.
ERASED = "erased"

# Storage partition of the series tables: the first day of the month of ``ts``.
SERIES_PARTITION = "ts_month"

# Lookups of the admissions and the name of their code column.
ADMISSION_CODES = {"units": "unit_id", "statuses": "status_id"}
ORPHAN_MODES = ("error", "quarantine", "keep")


def entities_of(preset: Preset) -> tuple[str, ...]:
    """The replicated tables: patients, admissions and every declared series."""
    return ("patients", "admissions", *(s.name for s in preset.series))


def lookup_names(preset: Preset) -> tuple[str, ...]:
    """The stored lookups: those of the admissions and one per coded series that names its own."""
    return (*ADMISSION_CODES, *(s.codes for s in preset.series if s.codes))


def code_column(lookup: str) -> str:
    return ADMISSION_CODES.get(lookup, "text_id")


def lookup_schema(name: str) -> T.StructType:
    return _schema((code_column(name), _L), ("label", _S))


def series_schema(spec: SeriesSpec) -> T.StructType:
    return CODED_SERIES if spec.kind == "code" else NUMBER_SERIES


# -- lookups -------------------------------------------------------------------


def build_lookups(spark: SparkSession, sources: Sources, preset: Preset) -> dict[str, DataFrame]:
    """All lookups freshly built from the warehouse dimensions and the fixed statuses."""
    return {
        "units": unit_lookup(sources.units, preset.cohort.units),
        "statuses": static_lookup(spark, preset.statuses, "status_id"),
        **{s.codes: code_lookup(sources.texts, s.parameter) for s in preset.series if s.codes},
    }


def setup_lookups(spark: SparkSession, store: Store, sources: Sources, preset: Preset) -> DataFrame:
    """Write the lookups keyed by code and report their sizes (lookup, rows).

    Each refresh replaces labels by code and keeps codes the batch lacks, so an empty batch
    rewrites the old content unchanged; a fetch that fails raises before anything is written.
    """
    lookups = build_lookups(spark, sources, preset)
    with store.transaction() as tx:
        run_concurrently([lambda n=n, b=b: refresh_stored_lookup(tx, n, b) for n, b in lookups.items()])
    return count_tables(spark, store, {n: lookup_schema(n) for n in lookup_names(preset)}, "lookup")


def count_tables(spark: SparkSession, store: Store, schemas: dict[str, T.StructType], label: str) -> DataFrame:
    """Row count of each named stored table, all in one job; an empty table gives 0."""
    return count_rows(spark, {n: store.read(n, s) for n, s in schemas.items()}, label)


def count_rows(spark: SparkSession, tables: dict[str, DataFrame], label: str) -> DataFrame:
    """Row count of each table, all in one job; an empty table gives 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias(label), "rows") for n, df in tables.items()]
    return spark.createDataFrame(reduce(DataFrame.unionByName, parts).collect(), _schema((label, _S), ("rows", _L)))


def refresh_stored_lookup(store: Store, name: str, batch: DataFrame) -> None:
    """Refresh one stored lookup from a batch: labels replaced by code, missing codes kept,
    an empty batch changes nothing. The batch is evaluated before anything is written, so a
    failed fetch leaves the lookup unchanged."""
    code = code_column(name)
    batch = batch.select(F.col(code).cast("long").alias(code), F.col("label").cast("string"))
    old = store.read(name, lookup_schema(name))
    store.replace(name, refresh_lookup(old, batch, code).coalesce(1))


def read_lookups(store: Store, preset: Preset) -> dict[str, DataFrame]:
    return {name: store.read(name, lookup_schema(name)) for name in lookup_names(preset)}


def read_stored(store: Store, preset: Preset) -> StoredTables:
    """The stored tables and lookups as the read path sees them."""
    lk = read_lookups(store, preset)
    own = {"code": F.col("text_id"), "number": F.col("value")}
    none = {"code": F.lit(None).cast("long"), "number": F.lit(None).cast("double")}
    names = {"code": "code", "number": "value"}
    parts = [
        store.read(s.name, series_schema(s)).select(
            F.lit(s.name).alias("series"), ID, "ts", *((own if k == s.kind else none)[k].alias(n) for k, n in names.items()), "src_seq"
        )
        for s in preset.series
    ]
    return StoredTables(
        patients=store.read("patients", PATIENTS),
        admissions=store.read("admissions", ADMISSIONS),
        readings=reduce(DataFrame.unionByName, parts),
        units=lk["units"],
        statuses=lk["statuses"],
        general_consent_codes=lk["general_consent_codes"],
        unit_consent_codes=lk["unit_consent_codes"],
    )


# -- sync state: cursors and members --------------------------------------------------
#
# One append-only table holds both: a cursor row (entity, NULL, synced_to) per pass and a
# member row (entity, patient_id, NULL) per patient whose history has been loaded. Writing
# them in one commit records the backfilled patients together with the cursor.

STATE = _schema(("entity", _S), ("patient_id", _L), ("synced_to", _TS))


def read_cursors(store: Store) -> dict[str, dt.datetime | None]:
    """entity -> synced_to; the cursor only moves forward, so the latest is the greatest.
    At most one small row per entity is brought to the driver."""
    rows = (
        store.read("sync_state", STATE)
        .where(F.col(ID).isNull())
        .groupBy("entity")
        .agg(F.max("synced_to").alias("synced_to"))
        .collect()
    )
    return {r["entity"]: r["synced_to"] for r in rows}


def cursor_table(store: Store) -> DataFrame:
    """The cursors as a table: entity, synced_to."""
    return (
        store.read("sync_state", STATE)
        .where(F.col(ID).isNull())
        .groupBy("entity")
        .agg(F.max("synced_to").alias("synced_to"))
    )


def members_of(store: Store, entity: str) -> DataFrame:
    """Patients whose history of ``entity`` has been loaded."""
    return store.read("sync_state", STATE).where((F.col("entity") == entity) & F.col(ID).isNotNull()).select(ID)


def seed_cursors(spark: SparkSession, store: Store, cursors: DataFrame) -> None:
    """Start a store from cursors kept elsewhere (entity, synced_to)."""
    store.append("sync_state", cursors.select("entity", F.lit(None).cast("long").alias(ID), "synced_to").coalesce(1))


def without_erased(store: Store, rows: DataFrame) -> DataFrame:
    """``rows`` without those of erased patients."""
    return rows.join(store.read(ERASED, MEMBERS), ID, "left_anti") if store.exists(ERASED) else rows


def cutoff_of(cursor: dt.datetime | None, overlap: dt.timedelta) -> dt.datetime | None:
    """Rows strictly after ``cursor - overlap``, cut to whole seconds, are fetched again."""
    return None if cursor is None else cut_datetime(cursor - overlap)


# -- extraction --------------------------------------------------------------------


def extract_series_set(
    signals: DataFrame,
    cohort: DataFrame,
    specs: list[SeriesSpec],
    cutoffs: dict[str, dt.datetime | None],
    newcomers: DataFrame | None = None,
) -> DataFrame:
    """Source rows of several series in one scan of the fact table, tagged with ``__entity``.

    Each series keeps rows strictly after its own cutoff (none: all rows, NULL times
    included); the OR of the per-series conditions is pushed into the Parquet scan.
    ``newcomers`` (patient_id, __entity) are patients whose whole history of that series is
    read instead, in a second scan restricted to them.
    """
    entity = F.lit(None).cast("string")
    for spec in specs:
        entity = F.when(F.col("parameter_id") == spec.parameter, F.lit(spec.name)).otherwise(entity)
    rows = signals.where(F.col("parameter_id").isin([s.parameter for s in specs])).withColumn("__entity", entity)
    conds = None
    for spec in specs:
        c = F.col("parameter_id") == spec.parameter
        if cutoffs.get(spec.name) is not None:
            c = c & (F.col("ts") > ntz_literal(cutoffs[spec.name]))
        conds = c if conds is None else conds | c
    recent = spread_over_time(rows.where(conds), cohort).drop("spread")
    if newcomers is None:
        return recent
    whole = None
    for spec in specs:
        members = newcomers.where(F.col("__entity") == spec.name)
        own = spread_over_time(rows.where(F.col("parameter_id") == spec.parameter), members)
        whole = own if whole is None else whole.unionByName(own)
    # Rows of newcomers after the cutoff come twice here, and once out of it.
    keys = ["__entity", ID, "ts", "src_seq"]
    return new_keys_only(recent, whole, keys, null_equal=True).unionByName(whole.drop("spread"))


# -- one pass ------------------------------------------------------------------------


@dataclass
class EntityResult:
    """What one pass did for one entity; ``written`` is the number of rows it added or, for
    admissions, added or overwrote (``None`` when the pass was asked not to count)."""

    entity: str
    fetched: int
    written: int | None
    synced_to: dt.datetime | None


def _stored_orphans(
    stored_adm: DataFrame, series: dict[str, DataFrame], lookups: dict[str, DataFrame], specs: Sequence[SeriesSpec]
) -> DataFrame:
    """Non-NULL references without a parent in the stored tables; ``series`` holds the tables of
    those ``specs`` that are stored."""
    parts = [
        find_orphans(stored_adm, lookups["units"], "unit_id", "unit_id").select(
            F.lit("admissions").alias("entity"), ID, F.col("admitted_at").alias("ts"),
            F.lit("unit_id").alias("ref"), F.col("unit_id").alias("code"),
        ),
        find_orphans(stored_adm, lookups["statuses"], "status_id", "status_id").select(
            F.lit("admissions").alias("entity"), ID, F.col("admitted_at").alias("ts"),
            F.lit("status_id").alias("ref"), F.col("status_id").alias("code"),
        ),
    ]
    for spec in specs:
        if spec.codes and spec.name in series:
            parts.append(
                find_orphans(series[spec.name], lookups[spec.codes], "text_id", "text_id").select(
                    F.lit(spec.name).alias("entity"), ID, "ts", F.lit("text_id").alias("ref"), F.col("text_id").alias("code")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_reasons(admissions: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Admissions rows with an unlabelled unit or status, with the reason; one row per row."""
    units = lookups["units"].select(F.col("unit_id").alias("__u")).where(F.col("__u").isNotNull())
    statuses = lookups["statuses"].select(F.col("status_id").alias("__s")).where(F.col("__s").isNotNull())
    flagged = (
        admissions.join(units, F.col("unit_id") == F.col("__u"), "left")
        .join(statuses, F.col("status_id") == F.col("__s"), "left")
        .withColumn(
            "reason",
            F.concat_ws(
                "; ",
                F.when(F.col("unit_id").isNotNull() & F.col("__u").isNull(), F.lit("unlabelled unit")),
                F.when(F.col("status_id").isNotNull() & F.col("__s").isNull(), F.lit("unlabelled status")),
            ),
        )
        .drop("__u", "__s")
    )
    return flagged


def sync_pass(
    spark: SparkSession,
    store: Store,
    sources: Sources,
    preset: Preset,
    *,
    backfill: bool = True,
    on_orphan: str = "keep",
    entities: tuple[str, ...] | None = None,
    write_cursors: bool = True,
    cohort: DataFrame | None = None,
    count_written: bool = True,
) -> list[EntityResult]:
    """Run one replication pass of ``entities`` (all of the preset's unless given) and return
    what it fetched and stored. A series declared in the preset needs nothing else to be synced.

    The cohort is selected from ``sources`` unless given (for example fixed beforehand over a
    fuller snapshot). Lookups must already be in the store (``setup_lookups``). An empty
    cohort writes nothing. Stays may lack declared columns (read as NULL) or bring others (ignored).

    All series share one cohort-restricted scan of the fact table and one statistics
    job; every table costs one write, and the cursors and members one more. The pass is one
    commit of ``store``.
    """
    if on_orphan not in ORPHAN_MODES:
        raise ValueError(f"on_orphan must be one of {ORPHAN_MODES}")
    entities = entities_of(preset) if entities is None else entities
    if cohort is None:
        cohort = select_cohort(sources.stays, sources.signals, preset.cohort)
    cohort = without_erased(store, cohort)
    own_cache = not cohort.is_cached
    if own_cache:
        cohort = cohort.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with store.transaction() as tx:
            return _sync_entities(spark, tx, sources, cohort, preset, entities, backfill, on_orphan, write_cursors, count_written)
    finally:
        if own_cache:
            cohort.unpersist()


def _sync_entities(
    spark: SparkSession,
    store: Store,
    sources: Sources,
    cohort: DataFrame,
    preset: Preset,
    entities: tuple[str, ...],
    backfill: bool,
    on_orphan: str,
    write_cursors: bool,
    count_written: bool,
) -> list[EntityResult]:
    cursors = read_cursors(store)
    if cohort.isEmpty():
        return [EntityResult(e, 0, 0 if count_written else None, cursors.get(e)) for e in entities]
    fetched: dict[str, int] = {}
    stored: dict[str, int] = {}
    synced: dict[str, dt.datetime | None] = {e: None for e in entities}
    lookups = read_lookups(store, preset)
    specs = [s for s in preset.series if s.name in entities]

    def stays_work() -> None:
        stays = conform(sources.stays, PATIENT_STAYS).join(cohort, ID, "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n_stays = stays.count()
            tasks = []
            if "patients" in entities:
                fetched["patients"] = n_stays
                tasks.append(lambda: store_patients(store, stays))
            if "admissions" in entities:
                fetched["admissions"] = n_stays
                tasks.append(lambda: stored.update(admissions=store_admissions(store, stays, lookups, on_orphan, count_written)))
            run_concurrently(tasks)
        finally:
            stays.unpersist()

    def series_work() -> None:
        stats = _sync_series(spark, store, sources.signals, cohort, specs, cursors, preset, backfill, write_cursors)
        for spec in specs:
            fetched[spec.name], synced[spec.name] = stats[spec.name]

    work = []
    if "patients" in entities or "admissions" in entities:
        work.append(stays_work)
    if specs:
        work.append(series_work)
    # The tables are independent; their jobs run side by side. Each series' cursor is
    # written only after every series table of the pass has been written.
    run_concurrently(work)
    if "admissions" in entities or any(s.codes for s in specs):
        update_orphans(store, preset, lookups)
    if count_written:
        others = {e: store.added(e, entity_schema(e, preset)) for e in entities if e != "admissions"}
        stored.update({r["entity"]: r["rows"] for r in count_rows(spark, others, "entity").collect()} if others else {})
    return [EntityResult(e, fetched[e], stored[e] if count_written else None, synced[e]) for e in entities]


def entity_schema(entity: str, preset: Preset) -> T.StructType:
    """Schema of one replicated table."""
    if entity == "patients":
        return PATIENTS
    if entity == "admissions":
        return ADMISSIONS
    return series_schema(next(s for s in preset.series if s.name == entity))


def store_patients(store: Store, stays: DataFrame) -> None:
    """Insert-if-absent: the first-arrived demographic row of a patient wins and later
    corrections are ignored."""
    stored = store.read("patients", PATIENTS)
    new = insert_if_absent(demographic_rows(stays), stored, [ID]).select(*PATIENTS.fieldNames())
    store.append("patients", new)


ADMISSION_KEY = [ID, "admitted_at"]


def store_admissions(
    store: Store, stays: DataFrame, lookups: dict[str, DataFrame], on_orphan: str = "keep", count: bool = False
) -> int | None:
    """Upsert keyed by (patient, admission second) with NULL times equal: the last-arrived row
    overwrites every other column, even with NULL. Only buckets of patients with a changed
    admission are rewritten. Returns how many rows the batch holds after the rule (if ``count``)."""
    names = ADMISSIONS.fieldNames()
    rows = last_per_key(admission_rows(stays), ADMISSION_KEY).select(*names)
    if on_orphan != "keep":
        rows = orphan_reasons(rows, lookups)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored, good = store.read("admissions", ADMISSIONS), rows
        gone = rows.select(*ADMISSION_KEY).limit(0)
        if on_orphan != "keep":
            good, bad = rows.where("reason = ''").select(*names), rows.where("reason <> ''")
            if on_orphan == "error" and (first := bad.select(ID, "unit_id", "status_id", "reason").first()) is not None:
                raise ValueError(f"admission without a parent lookup row: {first.asDict()}")
            if on_orphan == "quarantine":
                set_aside(store, rows.select(*ADMISSION_KEY), bad)
                gone = present_keys(bad, stored, ADMISSION_KEY)
        changed = good.subtract(stored).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = changed.select(*ADMISSION_KEY).unionByName(gone.select(*ADMISSION_KEY))
            merged = lambda old: new_keys_only(old, touched, ADMISSION_KEY, null_equal=True).unionByName(changed)
            if store.merge_keys("admissions", ADMISSIONS, ID, touched, merged) and store.exists("orphans"):
                recheck_admissions(store, touched, changed, lookups)
        finally:
            changed.unpersist()
        return good.count() if count else None
    finally:
        rows.unpersist()


def set_aside(store: Store, loaded: DataFrame, bad: DataFrame) -> None:
    """Quarantine ``bad`` admissions. Rows set aside before stay until the same admission is
    ``loaded`` again."""
    names = QUARANTINE.fieldNames()
    waiting = new_keys_only(store.read("admissions_quarantine", QUARANTINE), loaded, ADMISSION_KEY, null_equal=True)
    store.replace("admissions_quarantine", waiting.unionByName(bad.select(*names)))


# -- the orphan report: kept current from what changes ---------------------------------------


def recheck_admissions(store: Store, touched: DataFrame, changed: DataFrame, lookups: dict[str, DataFrame]) -> None:
    """Replace the report's lines on ``touched`` admissions by those on their ``changed`` rows."""
    old = store.read("orphans", ORPHANS)
    of_admissions = F.col("entity") == "admissions"
    keys = touched.select(ID, F.col("admitted_at").alias("ts"))
    kept = new_keys_only(old.where(of_admissions), keys, [ID, "ts"], null_equal=True)
    store.replace("orphans", reduce(DataFrame.unionByName, [old.where(~of_admissions), kept, _stored_orphans(changed, {}, lookups, ())]))


def known_codes(lookups: dict[str, DataFrame]) -> dict[str, list[int]]:
    """The codes that have a lookup row. Lookups are bounded by their code lists."""
    parts = [df.select(F.lit(n).alias("lookup"), F.col(code_column(n)).alias("code")) for n, df in lookups.items()]
    out: dict[str, list[int]] = {n: [] for n in lookups}
    for row in reduce(DataFrame.unionByName, parts).where("code is not null").distinct().collect():
        out[row["lookup"]].append(row["code"])
    return {n: sorted(codes) for n, codes in out.items()}


def update_orphans(store: Store, preset: Preset, lookups: dict[str, DataFrame]) -> None:
    """Bring the report of references without a parent up to date with this transaction.

    Stored history is read only for the first report, and when a lookup has lost a code. Otherwise
    the report changes by the series rows just added and loses the lines whose code now has a
    label (lines on admissions follow ``recheck_admissions``).
    """
    with store.transaction() as tx:
        codes, before = known_codes(lookups), tx.note("checked codes", {})
        lost = any(set(before.get(n, ())) - set(c) for n, c in codes.items())
        coded = [s for s in preset.series if s.codes]
        if lost or not tx.exists("orphans"):
            series = {s.name: tx.read(s.name, series_schema(s)) for s in coded if tx.exists(s.name)}
            tx.replace("orphans", _stored_orphans(tx.read("admissions", ADMISSIONS), series, lookups, coded))
        else:
            grown = {n: sorted(set(c) - set(before.get(n, ()))) for n, c in codes.items()}
            added = {s.name: tx.added(s.name, series_schema(s)) for s in coded if tx.has_added(s.name)}
            labelled = F.lit(False)
            for lookup, new in grown.items():
                of = [s.name for s in coded if s.codes == lookup]
                same = F.col("entity").isin(of) if of else (F.col("entity") == "admissions") & (F.col("ref") == code_column(lookup))
                labelled = labelled | (same & F.col("code").isin(new)) if new else labelled
            if added or any(grown.values()):
                kept = tx.read("orphans", ORPHANS).where(~labelled)
                new = _stored_orphans(tx.read("admissions", ADMISSIONS).limit(0), added, lookups, coded)
                tx.replace("orphans", kept.unionByName(new))
        if codes != before:
            tx.set_note("checked codes", codes)


def _sync_series(
    spark: SparkSession,
    store: Store,
    signals: DataFrame,
    cohort: DataFrame,
    specs: list[SeriesSpec],
    cursors: dict[str, dt.datetime | None],
    preset: Preset,
    backfill: bool,
    write_cursors: bool,
) -> dict[str, tuple[int, dt.datetime | None]]:
    """Incremental insert-if-absent of each series keyed by (patient, second); first arrival
    wins. Returns entity -> (rows fetched, new cursor)."""
    cutoffs = {spec.name: cutoff_of(cursors.get(spec.name), preset.overlap) for spec in specs}
    newcomers = None
    if backfill:
        parts = [
            cohort.join(members_of(store, spec.name), ID, "left_anti").withColumn("__entity", F.lit(spec.name))
            for spec in specs
            if cutoffs[spec.name] is not None
        ]
        if parts:
            newcomers = parts[0]
            for p in parts[1:]:
                newcomers = newcomers.unionByName(p)
            # Most passes bring no new cohort member; then the history scan is skipped.
            if newcomers.isEmpty():
                newcomers = None
    fetched = extract_series_set(signals, cohort, specs, cutoffs, newcomers)
    fetched = fetched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out, state_rows = {}, []
        for name, (n, hi) in store_series(store, fetched, specs).items():
            old = cursors.get(name)
            new_cursor = old if hi is None else (hi if old is None else max(old, hi))
            out[name] = (n, new_cursor)
            state_rows.append((name, None, new_cursor))
        if write_cursors:
            members = [
                cohort.join(members_of(store, spec.name), ID, "left_anti").select(
                    F.lit(spec.name).alias("entity"), ID, F.lit(None).cast("timestamp_ntz").alias("synced_to")
                )
                for spec in specs
            ]
            state = spark.createDataFrame(state_rows, STATE)
            for m in members:
                state = state.unionByName(m)
            store.append("sync_state", state)
        return out
    finally:
        fetched.unpersist()


def store_series(store: Store, fetched: DataFrame, specs: Sequence[SeriesSpec]) -> dict[str, tuple[int, dt.datetime | None]]:
    """Insert the new keys of all series from their fetched rows (tagged with ``__entity``), which
    should be cached. Returns the number of rows and the newest time of each."""
    newest = F.count(F.lit(1)).alias("n"), F.max("ts").alias("hi"), F.min("ts").alias("lo")
    stats = {r["__entity"]: r for r in fetched.groupBy("__entity").agg(*newest).collect()}
    timed = [s for s in specs if s.name in stats and stats[s.name]["lo"] is not None]
    run_concurrently([lambda s=s: _append_series(store, fetched, s, stats[s.name]["lo"]) for s in timed])
    return {s.name: (stats[s.name]["n"], stats[s.name]["hi"]) if s.name in stats else (0, None) for s in specs}


def _append_series(store: Store, fetched: DataFrame, spec: SeriesSpec, lo: dt.datetime) -> None:
    """Insert the fetched rows of one series whose key is not stored yet."""
    schema = series_schema(spec)
    rows = fetched.where((F.col("__entity") == spec.name) & F.col("ts").isNotNull())
    batch = stored_series_form(rows, spec)
    if store.exists(spec.name):
        stored = stored_candidates(store, spec.name, schema, lo)
        new = insert_if_absent(batch, stored, [ID, "ts"])
    else:
        new = first_per_key(batch, [ID, "ts"])
    append_series_rows(store, spec.name, new.select(*schema.fieldNames()))


def append_series_rows(store: Store, name: str, rows: DataFrame) -> None:
    """Append stored-form series rows, partitioned by month and sorted by time in each file,
    so that a time filter skips whole months and, within one, row groups."""
    rows = rows.withColumn(SERIES_PARTITION, month_start("ts")).sortWithinPartitions(SERIES_PARTITION, "ts")
    store.append(name, rows, partition_by=SERIES_PARTITION)


def run_concurrently(tasks: list) -> None:
    """Run independent driver-side steps (each submitting its own Spark jobs) side by side and
    re-raise the first failure after all have finished."""
    if len(tasks) <= 1:
        for t in tasks:
            t()
        return
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def stored_candidates(store: Store, name: str, schema: T.StructType, lo: dt.datetime) -> DataFrame:
    """The stored rows a batch can collide with.

    Only stored keys at or after the batch's first second can match: month folders before it
    are pruned, and within a month the files are sorted by time, so Parquet statistics skip
    older row groups.
    """
    first = cut_datetime(lo)
    month = F.col(SERIES_PARTITION) >= F.lit(first.date().replace(day=1))
    return store.read(name, schema, where=month).where(F.col("ts") >= ntz_literal(first))


def results_frame(spark: SparkSession, results: list[EntityResult]) -> DataFrame:
    return spark.createDataFrame([(r.entity, r.fetched, r.written, r.synced_to) for r in results], RESULT)


def table_counts(spark: SparkSession, store: Store, preset: Preset) -> DataFrame:
    """Rows per stored table: the lookups and the replicated tables."""
    schemas = {n: lookup_schema(n) for n in lookup_names(preset)}
    schemas.update({e: entity_schema(e, preset) for e in entities_of(preset)})
    return count_tables(spark, store, schemas, "table_name")


def first_load(spark: SparkSession, sources: Sources, preset: Preset) -> StoredTables:
    """What one pass writes into an empty store, as a lazy plan with no writes.

    The read-path reports use it to see the store's content without materializing it:
    first-arrived demographics, last-arrived admission per (patient, second) with NULL times
    equal, and first-arrived row per (patient, second) of each series, untimed rows dropped.
    """
    # Every branch below derives the same cohort; adaptive execution reuses its exchanges, so
    # the criteria are computed once per query.
    cohort = select_cohort(sources.stays, sources.signals, preset.cohort)
    stays = sources.stays.join(cohort, ID, "left_semi")
    signals = spread_over_time(sources.signals.where(
        F.col("parameter_id").isin([s.parameter for s in preset.series]) & F.col("ts").isNotNull()
    ), cohort)
    # All series in long form, de-duplicated together: one scan and one shuffle serve them all.
    firsts = first_per_key(split_signals(signals, preset.series, "spread"), ["series", ID, "ts", "spread"])
    lk = build_lookups(spark, sources, preset)
    return StoredTables(
        patients=first_per_key(demographic_rows(stays), [ID]).select(*PATIENTS.fieldNames()),
        admissions=last_per_key(admission_rows(stays), [ID, "admitted_at"]).select(*ADMISSIONS.fieldNames()),
        readings=firsts.drop("spread"),
        units=lk["units"],
        statuses=lk["statuses"],
        general_consent_codes=lk["general_consent_codes"],
        unit_consent_codes=lk["unit_consent_codes"],
    )


def ignored_corrections(sources: Sources, preset: Preset) -> DataFrame:
    """Stored values that the source has changed since: entity, patient_id, ts (NULL for patients),
    field, and the ``src_seq`` of the stored (first arrived) and of the latest row of the key.

    Covers the tables in which the first arrival wins. First and latest row come from one
    aggregate, which is reduced in each task before the shuffle.
    """
    cohort = select_cohort(sources.stays, sources.signals, preset.cohort)
    timed = sources.signals.where(F.col("parameter_id").isin([s.parameter for s in preset.series]) & F.col("ts").isNotNull())
    series = split_signals(spread_over_time(timed, cohort), preset.series, "spread").withColumnRenamed("series", "entity")
    people = demographic_rows(sources.stays.join(cohort, ID, "left_semi")).withColumn("entity", F.lit("patients"))

    def changed(rows: DataFrame, keys: list[str], ts: Column, fields: dict[str, Column]) -> DataFrame:
        row = F.struct("src_seq", *fields)
        ends = rows.groupBy(*keys).agg(F.min(row).alias("stored"), F.max(row).alias("latest"))
        differs = [F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"latest.{c}")), name) for c, name in fields.items()]
        return ends.select(
            "entity", ID, ts.alias("ts"), F.explode(F.array_compact(F.array(*differs))).alias("field"),
            F.col("stored.src_seq").alias("stored_seq"), F.col("latest.src_seq").alias("latest_seq"),
        )

    names = {c: F.lit(c) for c in ("birth_date", "last_name", "first_name")}
    return changed(people, ["entity", ID], F.lit(None).cast("timestamp_ntz"), names).unionByName(
        changed(series, ["entity", ID, "ts", "spread"], F.col("ts"), {"code": F.lit("text_id"), "value": F.lit("value")})
    )


def stored_orphans(tables: StoredTables, preset: Preset) -> DataFrame:
    """Orphan report over stored tables: entity, patient_id, ts, ref, code."""
    lookups = {
        "units": tables.units,
        "statuses": tables.statuses,
        "general_consent_codes": tables.general_consent_codes,
        "unit_consent_codes": tables.unit_consent_codes,
    }
    series = {"general_consents": tables.general_consents, "unit_consents": tables.unit_consents}
    return _stored_orphans(tables.admissions, series, lookups, [s for s in preset.series if s.codes in lookups])


def stored_tables(store: Store, preset: Preset) -> dict[str, DataFrame]:
    """Every stored table whole, by name. Lookups have the columns ``code`` and ``label``."""
    tables = {n: df.select(F.col(code_column(n)).alias("code"), "label") for n, df in read_lookups(store, preset).items()}
    schemas = {e: entity_schema(e, preset) for e in entities_of(preset)}
    schemas |= {"sync_state": STATE, "orphans": ORPHANS, "admissions_quarantine": QUARANTINE}
    return tables | {name: store.read(name, schema) for name, schema in schemas.items()}


def stored_query(
    spark: SparkSession, store: Store, preset: Preset, sql: str, more: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Run Spark SQL over the stored tables, registered as temporary views under their own
    names, and over the tables in ``more``."""
    for name, df in {**stored_tables(store, preset), **(more or {})}.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
