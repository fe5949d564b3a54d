"""Ready-to-run jobs over a folder of warehouse extracts.

Every function takes a SparkSession and the folder holding the extracts
(``patient_stays.parquet``, ``signals.parquet``, ...) and returns a DataFrame. Jobs that write
the registry store put it in a new folder under ``spark.checkpoint.dir``; the read-path
reports instead evaluate the content a first sync would store as one lazy plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.filters import all_of, any_of, date_after, id_prefix, number_filter, text_filter
from wardflow.functions.labels import age_years, measurement_label, subject_label
from wardflow.functions.times import cut_to_second, iso_date_text, ntz_literal, parse_offset_timestamp, swiss_date_text, wall_clock_instant
from wardflow.operators import cohort as C
from wardflow.operators import worklist as W
from wardflow.operators import decisions as D
from wardflow.operators.latest import last_seen
from wardflow.operators.lookups import distinct_lookup
from wardflow.operators.merge import first_per_key
from wardflow.operators.ordering import order_by_columns, with_position
from wardflow.operators.shape import plain_number
from wardflow.operators.shape import split_signals as split_series
from wardflow.plans import registry as R
from wardflow.plans import sync as S
from wardflow.presets import DECISION_EXCLUDED, DECISION_INCLUDED, GENERAL_CONSENT_GIVEN, TBI_SCREENING, UNIT_CONSENT_GIVEN, Preset, SeriesSpec
from wardflow.sources.store import Store, new_run_dir
from wardflow.sources.tables import Sources, load_sources

ID = "patient_id"
PRESET: Preset = TBI_SCREENING


def _sources(spark: SparkSession, sf_dir: str) -> Sources:
    return load_sources(spark, sf_dir)


def _new_store(spark: SparkSession, label: str) -> Store:
    return Store(spark, new_run_dir(spark, label))


# -- cohort ------------------------------------------------------------------------


def criterion_since(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Patients with any admission on or after the preset's earliest admission time."""
    return C.criterion_since(_sources(spark, sf_dir).stays, PRESET.cohort.since)


def criterion_in_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Patients with any admission in a listed care unit."""
    return C.criterion_in_units(_sources(spark, sf_dir).stays, PRESET.cohort.units)


def criterion_has_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Patients ever coded with the target diagnosis."""
    r = PRESET.cohort
    return C.criterion_has_code(_sources(spark, sf_dir).signals, r.diagnosis_parameter, r.diagnosis_codes)


def criterion_consent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Patients who ever gave general or unit consent."""
    return C.criterion_any_code(
        _sources(spark, sf_dir).signals,
        {PRESET.general_consent_parameter: GENERAL_CONSENT_GIVEN, PRESET.unit_consent_parameter: UNIT_CONSENT_GIVEN},
    )


def cohort_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cohort: patients meeting all three criteria."""
    src = _sources(spark, sf_dir)
    return C.select_cohort(src.stays, src.signals, PRESET.cohort)


def cohort_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of each criterion and of the cohort, zero counts kept."""
    src = _sources(spark, sf_dir)
    return C.criterion_sizes(C.criterion_rows(src.stays, src.signals, PRESET.cohort))


def approx_cohort_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate criterion sizes from fixed-size sketches (no id shuffle)."""
    src = _sources(spark, sf_dir)
    return C.approx_criterion_sizes(C.criterion_rows(src.stays, src.signals, PRESET.cohort))


def restrict_signals_to_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Signal rows of cohort patients, unchanged."""
    src = _sources(spark, sf_dir)
    return C.restrict_to_cohort(src.signals, C.select_cohort(src.stays, src.signals, PRESET.cohort))


# -- shaping and lookups -------------------------------------------------------------


def split_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The consent and score series of all patients in stored form, long format."""
    return split_series(_sources(spark, sf_dir).signals, PRESET.series)


def normalize_location_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw location text with UTC offsets as local wall-clock times cut to seconds."""
    stays = _sources(spark, sf_dir).stays
    return stays.select(
        "src_seq", F.col("located_at").alias("located_at_text"), parse_offset_timestamp("located_at").alias("located_at")
    )


def units_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labels of the listed care units."""
    src = _sources(spark, sf_dir)
    return S.build_lookups(spark, src, PRESET)["units"]


def consent_code_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labels of the general and unit consent codes."""
    lk = S.build_lookups(spark, _sources(spark, sf_dir), PRESET)
    return (
        lk["general_consent_codes"].select(F.lit("general_consent_codes").alias("lookup"), "text_id", "label")
        .unionByName(lk["unit_consent_codes"].select(F.lit("unit_consent_codes").alias("lookup"), "text_id", "label"))
    )


def _lookup_rows(lookups: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.select(F.lit(name).alias("lookup"), F.col(S.code_column(name)).alias("code"), "label")
        for name, df in lookups.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_setup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the four lookups to a new store and return their rows (lookup, code, label)."""
    store = _new_store(spark, "lookups")
    S.setup_lookups(spark, store, _sources(spark, sf_dir), PRESET)
    return _lookup_rows(S.read_lookups(store, PRESET))


# -- sync ---------------------------------------------------------------------------


def _first_sync_store(spark: SparkSession, sf_dir: str, label: str, **kw) -> tuple[Store, list[S.EntityResult]]:
    store = _new_store(spark, label)
    src = _sources(spark, sf_dir)
    S.setup_lookups(spark, store, src, PRESET)
    return store, S.sync_pass(spark, store, src, PRESET, **kw)


def first_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lookups, then one full pass into an empty store: fetched, written, cursor per entity."""
    _, results = _first_sync_store(spark, sf_dir, "first-sync")
    return S.results_frame(spark, results)


def table_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per stored table after lookup setup and a first sync."""
    store, _ = _first_sync_store(spark, sf_dir, "table-counts")
    return S.table_counts(spark, store, PRESET)


def sync_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A pass that stopped after its data but before its cursors, then replayed from the
    cursors last written (none): the store must hold exactly what one pass writes."""
    store, _ = _first_sync_store(spark, sf_dir, "sync-replay", write_cursors=False)
    S.sync_pass(spark, store, _sources(spark, sf_dir), PRESET)
    return S.count_tables(spark, store, {e: S.entity_schema(e, PRESET) for e in S.entities_of(PRESET)}, "entity")


def _load_entity(spark: SparkSession, sf_dir: str, entity: str, **kw) -> DataFrame:
    store, _ = _first_sync_store(spark, sf_dir, entity, entities=(entity,), **kw)
    return store.read(entity, S.entity_schema(entity, PRESET))


def patients_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored demographics: first-arrived row per cohort patient."""
    return _load_entity(spark, sf_dir, "patients")


def admissions_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored admissions: last-arrived row per (patient, admission second)."""
    return _load_entity(spark, sf_dir, "admissions")


def admissions_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored admissions with orphan rows set aside in a quarantine table."""
    return _load_entity(spark, sf_dir, "admissions", on_orphan="quarantine")


def general_consents_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored general consents: first arrival per (patient, second)."""
    return _load_entity(spark, sf_dir, "general_consents")


def unit_consents_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored unit consents: first arrival per (patient, second)."""
    return _load_entity(spark, sf_dir, "unit_consents")


def scores_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored coma scores: first arrival per (patient, second), values as doubles."""
    return _load_entity(spark, sf_dir, "scores")


def _given_cursors(src: Sources) -> dict[str, dt.datetime | None]:
    return {r["entity"]: r["synced_to"] for r in src.cursors.collect()}


def incremental_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows each series would fetch from its given cursor minus the overlap."""
    src = _sources(spark, sf_dir)
    cohort = C.select_cohort(src.stays, src.signals, PRESET.cohort)
    cursors = _given_cursors(src)
    cutoffs = {spec.name: S.cutoff_of(cursors.get(spec.name), PRESET.overlap) for spec in PRESET.series}
    rows = S.extract_series_set(src.signals, cohort, list(PRESET.series), cutoffs)
    return rows.select(
        F.col("__entity").alias("entity"), "src_seq", ID, "ts", "text_id", plain_number("value").alias("value")
    )


def advance_cursors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the series fetched from the given cursors, then move each cursor forward."""
    src = _sources(spark, sf_dir)
    store = _new_store(spark, "advance-cursors")
    S.setup_lookups(spark, store, src, PRESET)
    S.seed_cursors(spark, store, src.cursors)
    S.sync_pass(spark, store, src, PRESET, entities=tuple(s.name for s in PRESET.series), backfill=False)
    return S.cursor_table(store)


def sync_and_worklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lookups, a first sync, then the worklist served from the store."""
    store, _ = _first_sync_store(spark, sf_dir, "sync-and-worklist")
    src = _sources(spark, sf_dir)
    return W.worklist(W.overview(S.read_stored(store, PRESET), PRESET.as_of), src.decisions)


# -- read path over the stored content ------------------------------------------------


@dataclass(frozen=True)
class _Stored:
    t: W.StoredTables
    src: Sources


def _stored(spark: SparkSession, sf_dir: str) -> _Stored:
    src = _sources(spark, sf_dir)
    return _Stored(S.first_load(spark, src, PRESET), src)


def orphan_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored references without a parent lookup row."""
    return S.stored_orphans(_stored(spark, sf_dir).t, PRESET)


def latest_admission(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each stored patient's newest stored admission."""
    t = _stored(spark, sf_dir).t
    la = W.latest_admission(t.admissions.join(t.patients.select(ID), ID, "left_semi"))
    return la.select(ID, "admitted_at", "case_no", "unit_id", "bed_id", "status_id", "src_seq")


def decoded_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored admission with unit and status labels."""
    t = _stored(spark, sf_dir).t
    return W.decoded_admissions(t.admissions, t.units, t.statuses).select(
        ID, "admitted_at", "case_no", "unit_id", "unit", "bed_id", "status_id", "status"
    )


def latest_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest score column by column: last non-NULL value, newest time."""
    return W.latest_score(_stored(spark, sf_dir).t.scores)


def last_score_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest stored score time per patient."""
    return last_seen(_stored(spark, sf_dir).t.scores, "ts", "last_ts")


def latest_general_consent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest general consent per patient, decoded."""
    t = _stored(spark, sf_dir).t
    return W.latest_consent(t.general_consents, t.general_consent_codes)


def latest_unit_consent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest unit consent per patient, decoded."""
    t = _stored(spark, sf_dir).t
    return W.latest_consent(t.unit_consents, t.unit_consent_codes)


def score_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stored scores in time order with their position."""
    scores = _stored(spark, sf_dir).t.scores.select(ID, "ts", "value")
    return with_position(scores, [F.col("ts").asc(), F.col(ID).asc()], "pos")


def _overview(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, Sources]:
    s = _stored(spark, sf_dir)
    return W.overview(s.t, PRESET.as_of), s.src


def overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One wide row per stored patient."""
    return _overview(spark, sf_dir)[0]


def patient_ages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Completed years of each stored patient on the preset's reference date."""
    p = _stored(spark, sf_dir).t.patients
    return p.select(ID, "birth_date", age_years("birth_date", PRESET.as_of).alias("age"))


def score_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Display text of each stored patient's latest score."""
    t = _stored(spark, sf_dir).t
    df = t.patients.select(ID).join(W.latest_score(t.scores), ID, "left")
    return df.select(ID, "score", "score_at", measurement_label("score", "score_at").alias("score_label"))


def admission_date_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Admission day of every stored admission as ISO and day.month.year text."""
    a = _stored(spark, sf_dir).t.admissions
    return a.select(
        ID, "admitted_at", iso_date_text("admitted_at").alias("admitted_iso"), swiss_date_text("admitted_at").alias("admitted_label")
    )


def _name_order() -> list:
    return [F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last(), F.col(ID).asc()]


def subject_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pick-list labels of all stored patients, ordered by name."""
    ov = overview(spark, sf_dir)
    labelled = ov.select(ID, "last_name", "first_name", subject_label("last_name", "first_name", "case_no").alias("label"))
    return with_position(labelled, _name_order(), "pos").select(F.col(ID).alias("value"), "label", "pos")


def roster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overview ids and their number."""
    return W.roster(overview(spark, sf_dir))


def order_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored patients by last name, then first name, missing names last."""
    ov = overview(spark, sf_dir).select(ID, "last_name", "first_name")
    return with_position(ov, _name_order(), "pos")


# -- worklist and review lists ------------------------------------------------------------


def worklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The review worklist, most severe first."""
    ov, src = _overview(spark, sf_dir)
    return W.worklist(ov, src.decisions)


def _reviewed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overview rows with their decisions, without positions."""
    ov, src = _overview(spark, sf_dir)
    return W.attach_decisions(ov, src.decisions)


def _lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return W.with_bucket(worklist(spark, sf_dir))


def load_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored decisions with NULL read as pending."""
    return D.load_decisions(_sources(spark, sf_dir).decisions)


def split_by_decision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Worklist rows with their list: pending, included, excluded or none."""
    return _lists(spark, sf_dir).select(ID, "decision", "bucket", "pos")


def decision_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three review counts."""
    ov, src = _overview(spark, sf_dir)
    return W.decision_counts(W.attach_decisions(ov, src.decisions))


def pending_name_prefix(spark: SparkSession, sf_dir: str, prefix: str = "br") -> DataFrame:
    """Pending rows whose last name starts with ``prefix``, case ignored."""
    wl = _lists(spark, sf_dir)
    pred = all_of([F.col("bucket") == "pending", text_filter("last_name", "starts_with", prefix, null_as_empty=False)])
    return wl.where(pred).select(ID, "last_name", "pos")


def pending_id_prefix(spark: SparkSession, sf_dir: str, prefix: str = "1000012") -> DataFrame:
    """Pending rows whose id digits start with ``prefix``."""
    wl = _lists(spark, sf_dir)
    return wl.where(all_of([F.col("bucket") == "pending", id_prefix(ID, prefix)])).select(ID, "pos")


def decided_name_contains(spark: SparkSession, sf_dir: str, text: str = "mann") -> DataFrame:
    """Decided rows whose last name contains ``text``, case ignored."""
    wl = W.with_bucket(_reviewed(spark, sf_dir))
    pred = all_of([F.col("bucket").isin("included", "excluded"), text_filter("last_name", "contains", text)])
    return wl.where(pred).select(ID, "last_name", "decision", "bucket")


def age_range_filter(spark: SparkSession, sf_dir: str, low: int = 40, high: int = 70) -> DataFrame:
    """Worklist rows with age strictly between ``low`` and ``high``."""
    wl = worklist(spark, sf_dir)
    return wl.where(number_filter("age", "in_range", low, high)).select(ID, "age", "pos")


def admitted_after_filter(spark: SparkSession, sf_dir: str, day: dt.date = dt.date(2026, 5, 15)) -> DataFrame:
    """Worklist rows admitted on a calendar day after ``day``."""
    wl = worklist(spark, sf_dir)
    return wl.where(date_after("admitted_at", day)).select(ID, "admitted_at", "pos")


def combined_filter(
    spark: SparkSession, sf_dir: str, unit: str = "IPS Süd", young: int = 30, old: int = 75
) -> DataFrame:
    """Pending rows in one unit whose age is below ``young`` or above ``old``."""
    wl = _lists(spark, sf_dir)
    pred = all_of(
        [
            F.col("bucket") == "pending",
            text_filter("unit", "equals", unit, null_as_empty=False),
            any_of([number_filter("age", "lt", young), number_filter("age", "gt", old)]),
        ]
    )
    return wl.where(pred).select(ID, "unit", "age", "pos")


def decided_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The decided lists narrowed to id, case number, names and decision."""
    return W.decided_view(_reviewed(spark, sf_dir))


def order_by_unit_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Worklist re-sorted by unit ascending (NULL first), then age descending (NULL last)."""
    wl = worklist(spark, sf_dir).select(ID, "unit", "age")
    return order_by_columns(wl, [("unit", "asc_nulls_first"), ("age", "desc_nulls_last")])


# -- decisions ---------------------------------------------------------------------------


def apply_decision_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the edit events to the stored decisions and store the result keyed by patient."""
    src = _sources(spark, sf_dir)
    store = _new_store(spark, "decisions")
    store.replace_bucketed("decisions", D.apply_edits(src.decisions, src.edits), ID)
    return store.read("decisions", S.DECISIONS)


# -- further reports ------------------------------------------------------------------------


def consented_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cohort members who ever gave consent: the cohort narrowed by the consent criterion,
    for registries that include only consenting patients."""
    return C.intersect_criteria([cohort_select(spark, sf_dir), criterion_consent(spark, sf_dir)])


def quarantined_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Admissions set aside by a quarantining load, each with the reason it was set aside."""
    store, _ = _first_sync_store(spark, sf_dir, "quarantine", entities=("admissions",), on_orphan="quarantine")
    return store.read("admissions_quarantine", S.QUARANTINE)


def decision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit trail of the review decisions: each state, who set it and when it was replaced."""
    src = _sources(spark, sf_dir)
    return D.decision_states(src.decisions, src.edits)


def ignored_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored values that a later row of the source changes, which a load keeping the first
    arrival ignores."""
    return S.ignored_corrections(_sources(spark, sf_dir), PRESET)


# Vital signs and laboratory values, and the coded diagnosis, as further series.
FURTHER_SERIES = (
    *(SeriesSpec(f"parameter_{p}", p, "number") for p in (1101, 1102, 1103, 1104, 1105, 1106, 2201, 2202)),
    SeriesSpec("diagnoses", PRESET.cohort.diagnosis_parameter, "code", "diagnosis_codes"),
)


def declared_series_sync(spark: SparkSession, sf_dir: str, series: tuple[SeriesSpec, ...] = FURTHER_SERIES) -> DataFrame:
    """Sync further declared series for the cohort and return each patient's latest value of each."""
    preset, src = replace(PRESET, series=series), _sources(spark, sf_dir)
    store = _new_store(spark, "declared-series")
    S.setup_lookups(spark, store, src, preset)
    S.sync_pass(spark, store, src, preset, entities=tuple(s.name for s in series), count_written=False)
    lookups = S.read_lookups(store, preset)
    code, value = F.lit(None).cast("long").alias("text_id"), F.lit(None).cast("double").alias("value")
    out = None
    for spec in series:
        rows, parameter = store.read(spec.name, S.series_schema(spec)), F.lit(spec.parameter).cast("long").alias("parameter_id")
        if spec.kind == "number":
            latest = W.latest_score(rows).select(
                parameter, ID, F.col("score_at").alias("ts"), F.col("score").alias("value"), code, F.lit(None).cast("string").alias("label")
            )
        else:
            latest = W.latest_consent(rows, lookups[spec.codes]).select(parameter, ID, "ts", value, "text_id", "label")
        out = latest if out is None else out.unionByName(latest)
    return out


# Admissions, patients with a severe score and included patients per care unit.
UNIT_REPORT = """
SELECT a.unit_id, u.label AS unit, count(*) AS admissions, count(DISTINCT a.patient_id) AS patients,
       count(DISTINCT s.patient_id) AS severe, count(DISTINCT d.patient_id) AS included
FROM admissions a
LEFT JOIN units u ON u.code = a.unit_id
LEFT JOIN (SELECT DISTINCT patient_id FROM scores WHERE value <= 8) s ON s.patient_id = a.patient_id
LEFT JOIN registry_decisions d ON d.patient_id = a.patient_id AND d.decision = 'Ja'
GROUP BY a.unit_id, u.label"""


def stored_query(spark: SparkSession, sf_dir: str, query: str = UNIT_REPORT) -> DataFrame:
    """Run SQL text on the tables of a first sync and the review decisions, all by name."""
    store, _ = _first_sync_store(spark, sf_dir, "stored-query", count_written=False)
    return S.stored_query(spark, store, PRESET, query, {"registry_decisions": _sources(spark, sf_dir).decisions})


def daily_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily chart of the cohort: number, range, mean and last value of every numeric parameter."""
    src = _sources(spark, sf_dir)
    coded = [PRESET.cohort.diagnosis_parameter, *(s.parameter for s in PRESET.series if s.kind == "code")]
    numeric = src.signals.where(~F.col("parameter_id").isin(coded) & F.col("ts").isNotNull())
    rows = C.spread_over_time(numeric, C.select_cohort(src.stays, src.signals, PRESET.cohort)).select(
        ID, "parameter_id", cut_to_second("ts").alias("ts"), plain_number("value").alias("value"), "src_seq", "spread"
    )
    stored = first_per_key(rows, [ID, "parameter_id", "ts", "spread"])
    return stored.where("value IS NOT NULL").groupBy(ID, "parameter_id", F.to_date("ts").alias("day")).agg(
        F.count("value").alias("readings"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.avg("value").alias("mean"),
        F.max_by("value", "ts").alias("last_value"),
    )


def admission_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First, lowest and last coma score measured during each stored admission, which lasts until
    the patient's next one."""
    t = _stored(spark, sf_dir).t
    timed = t.admissions.where("admitted_at IS NOT NULL").select(ID, F.col("admitted_at").alias("ts"), F.col("admitted_at"))
    scores = C.spread_over_time(t.scores.where("value IS NOT NULL"), timed.select(ID).distinct()).select(ID, "spread", "ts", "value")
    # Each part of a patient's scores meets all their admissions once, in order of time: a score
    # belongs to the last admission before it.
    parts = F.explode(F.sequence(F.lit(0), F.lit(C.SPREAD - 1))).alias("spread")
    ordered = Window.partitionBy(ID, "spread").orderBy("ts", F.col("admitted_at").asc_nulls_last())
    events = timed.select("*", parts).unionByName(scores, allowMissingColumns=True)
    during = events.withColumn("admitted_at", F.last("admitted_at", ignorenulls=True).over(ordered)).where("value IS NOT NULL")
    scored = during.where("admitted_at IS NOT NULL").groupBy(ID, "admitted_at").agg(
        F.count("value").alias("readings"),
        F.min_by("value", "ts").alias("first_score"),
        F.min("ts").alias("first_at"),
        F.min("value").alias("lowest_score"),
        F.max_by("value", "ts").alias("last_score"),
        F.max("ts").alias("last_at"),
    )
    return t.admissions.select(ID, "admitted_at", "unit_id").join(scored, [ID, "admitted_at"], "left").fillna(0, ["readings"])


def _exported(spark: SparkSession, sf_dir: str, key: str) -> DataFrame:
    s = _stored(spark, sf_dir)
    return export_of(s.t, s.src, D.load_decisions(s.src.decisions), key)


def export_of(t: W.StoredTables, src: Sources, decisions: DataFrame, key: str = "demo-key:") -> DataFrame:
    """Scores of all included patients who ever gave consent, without anything that names them."""
    given = {PRESET.general_consent_parameter: GENERAL_CONSENT_GIVEN, PRESET.unit_consent_parameter: UNIT_CONSENT_GIVEN}
    included = W.attach_decisions(t.patients, decisions).where(F.col("decision") == DECISION_INCLUDED)
    return R.export_rows(included.join(C.criterion_any_code(src.signals, given), ID, "left_semi"), t.scores, key, PRESET)


def registry_export(spark: SparkSession, sf_dir: str, key: str = "demo-key:") -> DataFrame:
    """Write the scores of all included, consenting patients for the registry. Subjects are keyed
    digests, and times are seconds since the patient's first score, so nothing names a patient.
    A patient without scores has one row without a score."""
    store, export = _new_store(spark, "registry-export"), _exported(spark, sf_dir, key)
    store.replace("export", export)
    return store.read("export", export.schema)


def save_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the decisions of every editor as one set each, in the order in which the sets were
    finished. A set replaces the decisions of its own patients and leaves all others alone."""
    src, store = _sources(spark, sf_dir), _new_store(spark, "saved-decisions")
    store.replace_bucketed("decisions", D.load_decisions(src.decisions), ID)
    R.store_decisions(store, D.sets_by_editor(src.edits), "saved")
    return store.read("decisions", S.DECISIONS)


def quarantine_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store quarantined admissions once every care unit has a lookup row, and report which of them
    stay aside because of their status."""
    store, _ = _first_sync_store(spark, sf_dir, "release", entities=("admissions",), on_orphan="quarantine", count_written=False)
    S.refresh_stored_lookup(store, "units", distinct_lookup(_sources(spark, sf_dir).units, "unit_id", "label"))
    return R.release_quarantined(store, PRESET).select(ID, "admitted_at", "unit_id", "status_id", "src_seq", "released")


def erase_refusals(spark: SparkSession, sf_dir: str, refusal: int = 2) -> DataFrame:
    """Erase the patients who refuse general consent from every stored table, sync again, and report
    per table how many rows went and how many remain."""
    store, _ = _first_sync_store(spark, sf_dir, "erase", count_written=False)
    src = _sources(spark, sf_dir)
    store.replace_bucketed("decisions", src.decisions, ID)
    removed, _ = R.erase_patients(store, R.refusing_patients(store, refusal))
    S.sync_pass(spark, store, src, PRESET, count_written=False)
    schemas = {e: S.entity_schema(e, PRESET) for e in S.entities_of(PRESET)} | {"decisions": S.DECISIONS}
    left = {r["entity"]: r["rows"] for r in S.count_tables(spark, store, schemas, "entity").collect()}
    rows = [("registry_decisions" if n == "decisions" else n, removed.get(n, 0), left[n]) for n in schemas]
    return spark.createDataFrame(rows, "entity string, removed long, remaining long")


def screening_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each cohort patient met the last criterion, when a reviewer first decided, and the hours
    between."""
    src, rules = _sources(spark, sf_dir), PRESET.cohort
    admitted = F.col("admitted_at")
    stays = src.stays.groupBy(ID).agg(
        F.min(F.when(admitted >= ntz_literal(rules.since), admitted)).alias("recent"),
        F.min(F.when(F.col("unit_id").isin(list(rules.units)), admitted)).alias("listed"),
    )
    coded = (F.col("parameter_id") == rules.diagnosis_parameter) & F.col("text_id").isin(list(rules.diagnosis_codes))
    coded_at = src.signals.where(coded).groupBy(ID).agg(F.min("ts").alias("coded"))
    verdicts = D.counted_edits(src.edits).where(F.col("new_value").isin(DECISION_INCLUDED, DECISION_EXCLUDED))
    first = verdicts.groupBy(ID).agg(F.min(F.struct("edit_seq", "new_value", "edited_at", "editor")).alias("first"))
    known = F.col("recent").isNotNull() & F.col("listed").isNotNull() & F.col("coded").isNotNull()
    eligible = F.when(known, F.greatest("recent", "listed", "coded"))
    rows = C.select_cohort(src.stays, src.signals, rules).join(stays, ID, "left").join(coded_at, ID, "left").join(first, ID, "left")
    rows = rows.select(
        ID, eligible.alias("eligible_at"), F.col("first.new_value").alias("decision"), F.col("first.edited_at").alias("decided_at"), "first.editor"
    )
    micros = F.unix_micros(wall_clock_instant("decided_at")) - F.unix_micros(wall_clock_instant("eligible_at"))
    return rows.withColumn("waited_hours", micros / F.lit(3_600_000_000))
