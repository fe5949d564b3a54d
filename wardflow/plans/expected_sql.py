"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

Each constant is a complete query over the extracts registered as views under their table
names (``patient_stays``, ``signals``, ``care_units``, ``code_texts``, ``registry_decisions``,
``decision_edits``, ``sync_cursors``). They are written for clarity, not speed, and share the
common table expressions below; the Spark jobs are the implementation.
"""

from __future__ import annotations

# -- shared building blocks ----------------------------------------------------------------

_COHORT = """
since AS (SELECT DISTINCT patient_id FROM patient_stays
          WHERE admitted_at >= TIMESTAMP '2026-05-01 00:00:00' AND patient_id IS NOT NULL),
in_units AS (SELECT DISTINCT patient_id FROM patient_stays
             WHERE unit_id IN (1, 46, 48, 49, 50, 51, 68, 69) AND patient_id IS NOT NULL),
has_code AS (SELECT DISTINCT patient_id FROM signals
             WHERE parameter_id = 25671 AND text_id = 1 AND patient_id IS NOT NULL),
cohort AS (SELECT patient_id FROM since
           INTERSECT SELECT patient_id FROM in_units
           INTERSECT SELECT patient_id FROM has_code)"""

_LOCATED_PATTERN = (
    r"'^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?( [+-][0-9]{2}:[0-9]{2})?$'"
)

_LOCATED = f"""CASE WHEN regexp_matches(trim(located_at), {_LOCATED_PATTERN})
     THEN TRY_CAST(regexp_extract(trim(located_at), {_LOCATED_PATTERN}, 1) || ' ' ||
                   regexp_extract(trim(located_at), {_LOCATED_PATTERN}, 2) AS TIMESTAMP) END"""

_LOOKUPS = """
units AS (SELECT unit_id, min(label) AS label FROM care_units
          WHERE unit_id IN (1, 46, 48, 49, 50, 51, 68, 69) GROUP BY unit_id),
statuses AS (SELECT * FROM (VALUES (1, 'Geplante Aufnahme'), (2, 'Aufnahme'), (4, 'Anaesthesie'),
                                   (6, 'Verfügbar'), (7, 'Geschlossen')) AS s(status_id, label)),
gc_codes AS (SELECT text_id, min(label) AS label FROM code_texts
             WHERE parameter_id = 10480 AND text_id IS NOT NULL GROUP BY text_id),
uc_codes AS (SELECT text_id, min(label) AS label FROM code_texts
             WHERE parameter_id = 25583 AND text_id IS NOT NULL GROUP BY text_id)"""


def _series(name: str, parameter: int, value: str, value_name: str) -> str:
    return f"""
{name} AS (SELECT patient_id, ts, {value_name}, src_seq FROM (
    SELECT patient_id, date_trunc('second', ts) AS ts, {value} AS {value_name}, src_seq,
           row_number() OVER (PARTITION BY patient_id, date_trunc('second', ts) ORDER BY src_seq) AS rn
    FROM signals
    WHERE parameter_id = {parameter} AND ts IS NOT NULL
      AND patient_id IN (SELECT patient_id FROM cohort)) WHERE rn = 1)"""


_STORED = f"""{_COHORT},
stays_c AS (SELECT * FROM patient_stays WHERE patient_id IN (SELECT patient_id FROM cohort)),
patients AS (SELECT patient_id, birth_date, last_name, first_name, src_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY src_seq) AS rn FROM stays_c) WHERE rn = 1),
admissions AS (SELECT patient_id, admitted_at, case_no, unit_id, bed_id, status_id, located_at, src_seq FROM (
    SELECT patient_id, date_trunc('second', admitted_at) AS admitted_at, case_no, unit_id, bed_id, status_id,
           {_LOCATED} AS located_at, src_seq,
           row_number() OVER (PARTITION BY patient_id, date_trunc('second', admitted_at) ORDER BY src_seq DESC) AS rn
    FROM stays_c) WHERE rn = 1),
{_series("general_consents", 10480, "text_id", "text_id")},
{_series("unit_consents", 25583, "text_id", "text_id")},
{_series("scores", 13736, "CAST(value AS DOUBLE)", "value")},
{_LOOKUPS}"""

_OVERVIEW = f"""{_STORED},
latest_adm AS (SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY patient_id ORDER BY admitted_at DESC NULLS LAST, src_seq DESC) AS rn
    FROM admissions a) WHERE rn = 1),
latest_score AS (SELECT patient_id, arg_max(value, ts) FILTER (WHERE value IS NOT NULL) AS score,
                        max(ts) AS score_at FROM scores GROUP BY patient_id),
latest_gc AS (
    SELECT patient_id, ts, text_id, (SELECT any_value(label) FROM gc_codes k WHERE k.text_id = newest.text_id) AS label
    FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY ts DESC) AS age_rank FROM general_consents) newest
    WHERE age_rank = 1),
latest_uc AS (
    SELECT patient_id, ts, text_id, (SELECT any_value(label) FROM uc_codes k WHERE k.text_id = newest.text_id) AS label
    FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY ts DESC) AS age_rank FROM unit_consents) newest
    WHERE age_rank = 1),
overview AS (
    SELECT p.patient_id, p.birth_date, p.last_name, p.first_name, a.case_no, a.bed_id,
           u.label AS unit, s.label AS status, ls.score, ls.score_at,
           g.label AS general_consent, uc.label AS unit_consent,
           CAST(year(DATE '2026-07-01') - year(p.birth_date)
                - CASE WHEN 701 < month(p.birth_date) * 100 + day(p.birth_date) THEN 1 ELSE 0 END AS INTEGER) AS age,
           CASE WHEN ls.score IS NULL THEN ''
                ELSE CAST(CAST(trunc(ls.score) AS BIGINT) AS VARCHAR) || ' (' || strftime(ls.score_at, '%d.%m.%Y %H:%M') || ')'
           END AS score_label,
           a.admitted_at, strftime(a.admitted_at, '%Y-%m-%d') AS admitted_iso,
           strftime(a.admitted_at, '%d.%m.%Y') AS admitted_label
    FROM patients p
    LEFT JOIN latest_adm a ON p.patient_id = a.patient_id
    LEFT JOIN units u ON a.unit_id = u.unit_id
    LEFT JOIN statuses s ON a.status_id = s.status_id
    LEFT JOIN latest_score ls ON p.patient_id = ls.patient_id
    LEFT JOIN latest_gc g ON p.patient_id = g.patient_id
    LEFT JOIN latest_uc uc ON p.patient_id = uc.patient_id)"""

_WORKLIST = f"""{_OVERVIEW},
worklist AS (
    SELECT o.*, coalesce(d.decision, '') AS decision,
           row_number() OVER (ORDER BY o.score ASC NULLS LAST, o.patient_id) AS pos
    FROM overview o LEFT JOIN registry_decisions d ON o.patient_id = d.patient_id),
lists AS (
    SELECT *, CASE decision WHEN '' THEN 'pending' WHEN 'Ja' THEN 'included' WHEN 'Nein' THEN 'excluded' END AS bucket
    FROM worklist)"""

_STORED_COUNTS = """
SELECT 'patients' AS entity, count(*) AS n FROM patients
UNION ALL SELECT 'admissions', count(*) FROM admissions
UNION ALL SELECT 'general_consents', count(*) FROM general_consents
UNION ALL SELECT 'unit_consents', count(*) FROM unit_consents
UNION ALL SELECT 'scores', count(*) FROM scores"""

# -- cohort --------------------------------------------------------------------------------

CRITERION_SINCE = f"WITH {_COHORT} SELECT patient_id FROM since"
CRITERION_IN_UNITS = f"WITH {_COHORT} SELECT patient_id FROM in_units"
CRITERION_HAS_CODE = f"WITH {_COHORT} SELECT patient_id FROM has_code"
CRITERION_CONSENT = """
SELECT DISTINCT patient_id FROM signals
WHERE patient_id IS NOT NULL
  AND ((parameter_id = 10480 AND text_id = 1) OR (parameter_id = 25583 AND text_id IN (2, 4)))"""
COHORT_SELECT = f"WITH {_COHORT} SELECT patient_id FROM cohort"
COHORT_SIZES = f"""WITH {_COHORT}
SELECT 'since' AS criterion, count(*) AS patients FROM since
UNION ALL SELECT 'in_units', count(*) FROM in_units
UNION ALL SELECT 'has_code', count(*) FROM has_code
UNION ALL SELECT 'cohort', count(*) FROM cohort"""
RESTRICT_SIGNALS_TO_COHORT = f"""WITH {_COHORT}
SELECT src_seq, patient_id, ts, parameter_id, text_id, value FROM signals
WHERE patient_id IN (SELECT patient_id FROM cohort)"""

# -- shaping and lookups ----------------------------------------------------------------------

SPLIT_SIGNALS = """
SELECT CASE parameter_id WHEN 10480 THEN 'general_consents' WHEN 25583 THEN 'unit_consents' ELSE 'scores' END AS series,
       src_seq, patient_id, date_trunc('second', ts) AS ts,
       CASE WHEN parameter_id IN (10480, 25583) THEN text_id END AS code,
       CASE WHEN parameter_id = 13736 THEN CAST(value AS DOUBLE) END AS value
FROM signals WHERE parameter_id IN (10480, 25583, 13736)"""
NORMALIZE_LOCATION_TIMES = f"SELECT src_seq, located_at AS located_at_text, {_LOCATED} AS located_at FROM patient_stays"
UNITS_LOOKUP = f"WITH {_LOOKUPS.strip()} SELECT unit_id, label FROM units"
CONSENT_CODE_LOOKUPS = f"""WITH {_LOOKUPS.strip()}
SELECT 'general_consent_codes' AS lookup, text_id, label FROM gc_codes
UNION ALL SELECT 'unit_consent_codes', text_id, label FROM uc_codes"""
LOOKUP_SETUP = f"""WITH {_LOOKUPS.strip()}
SELECT 'units' AS lookup, unit_id AS code, label FROM units
UNION ALL SELECT 'statuses', status_id, label FROM statuses
UNION ALL SELECT 'general_consent_codes', text_id, label FROM gc_codes
UNION ALL SELECT 'unit_consent_codes', text_id, label FROM uc_codes"""

# -- stored tables -----------------------------------------------------------------------------

PATIENTS_LOAD = f"WITH {_STORED} SELECT * FROM patients"
ADMISSIONS_UPSERT = f"WITH {_STORED} SELECT * FROM admissions"
GENERAL_CONSENTS_LOAD = f"WITH {_STORED} SELECT * FROM general_consents"
UNIT_CONSENTS_LOAD = f"WITH {_STORED} SELECT * FROM unit_consents"
SCORES_LOAD = f"WITH {_STORED} SELECT * FROM scores"
ADMISSIONS_QUARANTINE = f"""WITH {_STORED}
SELECT a.* FROM admissions a
WHERE (a.unit_id IS NULL OR a.unit_id IN (SELECT unit_id FROM units))
  AND (a.status_id IS NULL OR a.status_id IN (SELECT status_id FROM statuses))"""
ORPHAN_REPORT = f"""WITH {_STORED}
SELECT 'admissions' AS entity, patient_id, admitted_at AS ts, 'unit_id' AS ref, unit_id AS code FROM admissions
WHERE unit_id IS NOT NULL AND unit_id NOT IN (SELECT unit_id FROM units)
UNION ALL
SELECT 'admissions', patient_id, admitted_at, 'status_id', status_id FROM admissions
WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM statuses)
UNION ALL
SELECT 'general_consents', patient_id, ts, 'text_id', text_id FROM general_consents
WHERE text_id IS NOT NULL AND text_id NOT IN (SELECT text_id FROM gc_codes)
UNION ALL
SELECT 'unit_consents', patient_id, ts, 'text_id', text_id FROM unit_consents
WHERE text_id IS NOT NULL AND text_id NOT IN (SELECT text_id FROM uc_codes)"""

# -- sync ---------------------------------------------------------------------------------------

_FETCHED = f"""{_COHORT},
cur AS (SELECT entity, synced_to,
               date_trunc('second', synced_to - INTERVAL 10 MINUTE) AS cutoff FROM sync_cursors),
series(entity, parameter_id) AS (VALUES ('general_consents', 10480), ('unit_consents', 25583), ('scores', 13736)),
fetched AS (
    SELECT se.entity, s.src_seq, s.patient_id, s.ts, s.text_id, CAST(s.value AS DOUBLE) AS value
    FROM signals s JOIN series se ON s.parameter_id = se.parameter_id
    LEFT JOIN cur c ON c.entity = se.entity
    WHERE s.patient_id IN (SELECT patient_id FROM cohort)
      AND (c.cutoff IS NULL OR s.ts > c.cutoff))"""

INCREMENTAL_EXTRACT = f"WITH {_FETCHED} SELECT * FROM fetched"
ADVANCE_CURSORS = f"""WITH {_FETCHED}
SELECT c.entity,
       CASE WHEN m.hi IS NULL THEN c.synced_to
            WHEN c.synced_to IS NULL THEN m.hi
            ELSE greatest(c.synced_to, m.hi) END AS synced_to
FROM sync_cursors c
LEFT JOIN (SELECT entity, max(ts) AS hi FROM fetched GROUP BY entity) m ON c.entity = m.entity"""

FIRST_SYNC = f"""WITH {_STORED},
stored_counts AS ({_STORED_COUNTS}),
fetched AS (
    SELECT 'patients' AS entity, count(*) AS fetched, CAST(NULL AS TIMESTAMP) AS synced_to FROM stays_c
    UNION ALL SELECT 'admissions', count(*), CAST(NULL AS TIMESTAMP) FROM stays_c
    UNION ALL SELECT CASE parameter_id WHEN 10480 THEN 'general_consents' WHEN 25583 THEN 'unit_consents'
                       ELSE 'scores' END, count(*), max(ts)
    FROM signals WHERE parameter_id IN (10480, 25583, 13736) AND patient_id IN (SELECT patient_id FROM cohort)
    GROUP BY parameter_id)
SELECT f.entity, f.fetched, s.n AS written, f.synced_to FROM fetched f JOIN stored_counts s ON f.entity = s.entity"""

TABLE_COUNTS = f"""WITH {_STORED}
SELECT 'units' AS table_name, count(*) AS rows FROM units
UNION ALL SELECT 'statuses', count(*) FROM statuses
UNION ALL SELECT 'general_consent_codes', count(*) FROM gc_codes
UNION ALL SELECT 'unit_consent_codes', count(*) FROM uc_codes
UNION ALL SELECT entity, n FROM ({_STORED_COUNTS})"""

SYNC_REPLAY = f"WITH {_STORED} SELECT entity, n AS rows FROM ({_STORED_COUNTS})"

# -- read path ------------------------------------------------------------------------------------

_WL_COLUMNS = """patient_id, birth_date, last_name, first_name, case_no, bed_id, unit, status, score, score_at,
       general_consent, unit_consent, age, score_label, admitted_at, admitted_iso, admitted_label"""

LATEST_ADMISSION = f"""WITH {_OVERVIEW}
SELECT patient_id, admitted_at, case_no, unit_id, bed_id, status_id, src_seq FROM latest_adm"""
DECODED_ADMISSIONS = f"""WITH {_STORED}
SELECT a.patient_id, a.admitted_at, a.case_no, a.unit_id, u.label AS unit, a.bed_id, a.status_id, s.label AS status
FROM admissions a LEFT JOIN units u ON a.unit_id = u.unit_id LEFT JOIN statuses s ON a.status_id = s.status_id"""
LATEST_SCORE = f"WITH {_OVERVIEW} SELECT patient_id, score, score_at FROM latest_score"
LAST_SCORE_TIME = f"WITH {_STORED} SELECT patient_id, max(ts) AS last_ts FROM scores GROUP BY patient_id"
LATEST_GENERAL_CONSENT = f"WITH {_OVERVIEW} SELECT patient_id, ts, text_id, label FROM latest_gc"
LATEST_UNIT_CONSENT = f"WITH {_OVERVIEW} SELECT patient_id, ts, text_id, label FROM latest_uc"
SCORE_HISTORY = f"""WITH {_STORED}
SELECT patient_id, ts, value, row_number() OVER (ORDER BY ts, patient_id) AS pos FROM scores"""
OVERVIEW = f"WITH {_OVERVIEW} SELECT * FROM overview"
PATIENT_AGES = f"WITH {_OVERVIEW} SELECT patient_id, birth_date, age FROM overview"
SCORE_LABELS = f"WITH {_OVERVIEW} SELECT patient_id, score, score_at, score_label FROM overview"
ADMISSION_DATE_LABELS = f"""WITH {_STORED}
SELECT patient_id, admitted_at, strftime(admitted_at, '%Y-%m-%d') AS admitted_iso,
       strftime(admitted_at, '%d.%m.%Y') AS admitted_label FROM admissions"""
SUBJECT_LABELS = f"""WITH {_OVERVIEW}
SELECT patient_id AS value,
       coalesce(last_name, '?') || ', ' || coalesce(first_name, '?') || ' (Fallnr. ' || coalesce(case_no, '?') || ')' AS label,
       row_number() OVER (ORDER BY last_name ASC NULLS LAST, first_name ASC NULLS LAST, patient_id) AS pos
FROM overview"""
ROSTER = f"WITH {_OVERVIEW} SELECT patient_id, count(*) OVER () AS n_patients FROM overview"
ORDER_BY_NAME = f"""WITH {_OVERVIEW}
SELECT patient_id, last_name, first_name,
       row_number() OVER (ORDER BY last_name ASC NULLS LAST, first_name ASC NULLS LAST, patient_id) AS pos
FROM overview"""

WORKLIST = f"WITH {_WORKLIST} SELECT {_WL_COLUMNS}, decision, pos FROM worklist"
SYNC_AND_WORKLIST = WORKLIST
LOAD_DECISIONS = "SELECT patient_id, coalesce(decision, '') AS decision FROM registry_decisions"
SPLIT_BY_DECISION = f"WITH {_WORKLIST} SELECT patient_id, decision, bucket, pos FROM lists"
DECISION_COUNTS = f"""WITH {_WORKLIST}
SELECT count(*) FILTER (WHERE bucket = 'pending') AS pending,
       count(*) FILTER (WHERE bucket = 'included') AS included,
       count(*) FILTER (WHERE bucket = 'excluded') AS excluded FROM lists"""
PENDING_NAME_PREFIX = f"""WITH {_WORKLIST}
SELECT patient_id, last_name, pos FROM lists
WHERE bucket = 'pending' AND starts_with(lower(last_name), 'br')"""
PENDING_ID_PREFIX = f"""WITH {_WORKLIST}
SELECT patient_id, pos FROM lists
WHERE bucket = 'pending' AND starts_with(CAST(patient_id AS VARCHAR), '1000012')"""
DECIDED_NAME_CONTAINS = f"""WITH {_WORKLIST}
SELECT patient_id, last_name, decision, bucket FROM lists
WHERE bucket IN ('included', 'excluded') AND contains(lower(coalesce(last_name, '')), 'mann')"""
AGE_RANGE_FILTER = f"WITH {_WORKLIST} SELECT patient_id, age, pos FROM worklist WHERE age > 40 AND age < 70"
ADMITTED_AFTER_FILTER = f"""WITH {_WORKLIST}
SELECT patient_id, admitted_at, pos FROM worklist WHERE CAST(admitted_at AS DATE) > DATE '2026-05-15'"""
COMBINED_FILTER = f"""WITH {_WORKLIST}
SELECT patient_id, unit, age, pos FROM lists
WHERE bucket = 'pending' AND lower(unit) = lower('IPS Süd') AND (age < 30 OR age > 75)"""
DECIDED_VIEW = f"""WITH {_WORKLIST}
SELECT patient_id, case_no, last_name, first_name, decision, bucket FROM lists WHERE bucket IN ('included', 'excluded')"""
ORDER_BY_UNIT_AGE = f"""WITH {_WORKLIST}
SELECT patient_id, unit, age,
       row_number() OVER (ORDER BY unit ASC NULLS FIRST, age DESC NULLS LAST, patient_id) AS pos
FROM worklist"""

# -- decisions -------------------------------------------------------------------------------------

APPLY_DECISION_EDITS = """
WITH last_edit AS (
    SELECT patient_id, coalesce(new_value, '') AS decision FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY edit_seq DESC) AS rn
        FROM decision_edits WHERE field = 'decision') WHERE rn = 1)
SELECT patient_id, coalesce(decision, '') AS decision FROM registry_decisions
WHERE patient_id NOT IN (SELECT patient_id FROM last_edit)
UNION ALL SELECT patient_id, decision FROM last_edit"""

# -- further reports -------------------------------------------------------------------------------

CONSENTED_COHORT = f"""WITH {_COHORT}
SELECT patient_id FROM cohort
INTERSECT
SELECT DISTINCT patient_id FROM signals
WHERE patient_id IS NOT NULL
  AND ((parameter_id = 10480 AND text_id = 1) OR (parameter_id = 25583 AND text_id IN (2, 4)))"""

QUARANTINED_ADMISSIONS = f"""WITH {_STORED},
flagged AS (
    SELECT a.*,
           concat_ws('; ',
               CASE WHEN a.unit_id IS NOT NULL AND a.unit_id NOT IN (SELECT unit_id FROM units) THEN 'unlabelled unit' END,
               CASE WHEN a.status_id IS NOT NULL AND a.status_id NOT IN (SELECT status_id FROM statuses)
                    THEN 'unlabelled status' END) AS reason
    FROM admissions a)
SELECT * FROM flagged WHERE reason <> ''"""

DECISION_HISTORY = """
WITH edits AS (SELECT patient_id, coalesce(new_value, '') AS decision, edit_seq, edited_at, editor
               FROM decision_edits WHERE field = 'decision'),
taken AS (
    SELECT patient_id, coalesce(decision, '') AS decision, NULL AS edit_seq, NULL AS edited_at, NULL AS editor
    FROM registry_decisions
    UNION ALL SELECT DISTINCT patient_id, '', NULL, NULL, NULL FROM edits
    WHERE patient_id NOT IN (SELECT patient_id FROM registry_decisions)
    UNION ALL SELECT * FROM edits),
compared AS (SELECT *, lag(decision) OVER (PARTITION BY patient_id ORDER BY edit_seq NULLS FIRST) AS before FROM taken)
SELECT patient_id, row_number() OVER w - 1 AS version, decision, edit_seq AS from_seq, edited_at AS changed_at, editor,
       lead(edit_seq) OVER w AS to_seq
FROM compared WHERE before IS DISTINCT FROM decision
WINDOW w AS (PARTITION BY patient_id ORDER BY edit_seq NULLS FIRST)"""

_FURTHER = """
further AS (SELECT * FROM (
    SELECT parameter_id, patient_id, date_trunc('second', ts) AS ts, CAST(value AS DOUBLE) AS value, text_id,
           row_number() OVER (PARTITION BY parameter_id, patient_id, date_trunc('second', ts) ORDER BY src_seq) AS rn
    FROM signals WHERE ts IS NOT NULL AND patient_id IN (SELECT patient_id FROM cohort)) WHERE rn = 1)"""

DECLARED_SERIES_SYNC = f"""WITH {_COHORT}, {_FURTHER}
SELECT parameter_id, patient_id, max(ts) AS ts, arg_max(value, ts) FILTER (WHERE value IS NOT NULL) AS value,
       CAST(NULL AS BIGINT) AS text_id, CAST(NULL AS VARCHAR) AS label
FROM further WHERE parameter_id IN (1101, 1102, 1103, 1104, 1105, 1106, 2201, 2202) GROUP BY parameter_id, patient_id
UNION ALL
SELECT 25671, patient_id, ts, NULL, text_id,
       (SELECT min(label) FROM code_texts c WHERE c.parameter_id = 25671 AND c.text_id = newest.text_id)
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY ts DESC) AS age_rank
      FROM further WHERE parameter_id = 25671) newest WHERE age_rank = 1"""

STORED_QUERY = f"""WITH {_STORED}
SELECT unit_id, (SELECT label FROM units u WHERE u.unit_id = a.unit_id) AS unit, count(*) AS admissions,
       count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) FILTER (WHERE patient_id IN (SELECT patient_id FROM scores WHERE value <= 8)) AS severe,
       count(DISTINCT patient_id) FILTER (
           WHERE patient_id IN (SELECT patient_id FROM registry_decisions WHERE decision = 'Ja')) AS included
FROM admissions a GROUP BY unit_id"""

DAILY_READINGS = f"""WITH {_COHORT}, {_FURTHER}
SELECT patient_id, parameter_id, CAST(ts AS DATE) AS day, count(*) AS readings, min(value) AS lowest,
       max(value) AS highest, avg(value) AS mean, arg_max(value, ts) AS last_value
FROM further WHERE parameter_id NOT IN (10480, 25583, 25671) AND value IS NOT NULL
GROUP BY patient_id, parameter_id, CAST(ts AS DATE)"""

ADMISSION_SEVERITY = f"""WITH {_STORED}
SELECT a.patient_id, a.admitted_at, any_value(a.unit_id) AS unit_id, count(s.ts) AS readings,
       arg_min(s.value, s.ts) AS first_score, min(s.ts) AS first_at, min(s.value) AS lowest_score,
       arg_max(s.value, s.ts) AS last_score, max(s.ts) AS last_at
FROM admissions a LEFT JOIN scores s
  ON s.patient_id = a.patient_id AND s.value IS NOT NULL
 AND a.admitted_at = (SELECT max(b.admitted_at) FROM admissions b WHERE b.patient_id = s.patient_id AND b.admitted_at <= s.ts)
GROUP BY a.patient_id, a.admitted_at"""

REGISTRY_EXPORT = f"""WITH {_WORKLIST}
SELECT sha256('demo-key:' || l.patient_id) AS subject, l.age,
       CAST(epoch(s.ts) - epoch(min(s.ts) OVER (PARTITION BY l.patient_id)) AS BIGINT) AS seconds_in, s.value AS score
FROM lists l LEFT JOIN scores s ON s.patient_id = l.patient_id
WHERE l.bucket = 'included' AND l.patient_id IN ({CRITERION_CONSENT})"""


IGNORED_CORRECTIONS = f"""WITH {_STORED},
newest_stay AS (SELECT * FROM stays_c s WHERE src_seq = (SELECT max(src_seq) FROM stays_c x WHERE x.patient_id = s.patient_id)),
newest_signal AS (
    SELECT patient_id, parameter_id, date_trunc('second', ts) AS ts, max(src_seq) AS src_seq,
           arg_max(struct_pack(text_id := text_id, value := CAST(value AS DOUBLE)), src_seq) AS last
    FROM signals WHERE ts IS NOT NULL GROUP BY ALL)
SELECT 'patients' AS entity, p.patient_id, CAST(NULL AS TIMESTAMP) AS ts, f.field, p.src_seq AS stored_seq, n.src_seq AS latest_seq
FROM patients p JOIN newest_stay n USING (patient_id)
CROSS JOIN (VALUES ('birth_date'), ('last_name'), ('first_name')) AS f(field)
WHERE CASE f.field WHEN 'birth_date' THEN p.birth_date IS DISTINCT FROM n.birth_date
                   WHEN 'last_name' THEN p.last_name IS DISTINCT FROM n.last_name
                   ELSE p.first_name IS DISTINCT FROM n.first_name END
UNION ALL
SELECT 'general_consents', g.patient_id, g.ts, 'text_id', g.src_seq, n.src_seq
FROM general_consents g JOIN newest_signal n ON n.patient_id = g.patient_id AND n.ts = g.ts AND n.parameter_id = 10480
WHERE g.text_id IS DISTINCT FROM n.last.text_id
UNION ALL
SELECT 'unit_consents', u.patient_id, u.ts, 'text_id', u.src_seq, n.src_seq
FROM unit_consents u JOIN newest_signal n ON n.patient_id = u.patient_id AND n.ts = u.ts AND n.parameter_id = 25583
WHERE u.text_id IS DISTINCT FROM n.last.text_id
UNION ALL
SELECT 'scores', s.patient_id, s.ts, 'value', s.src_seq, n.src_seq
FROM scores s JOIN newest_signal n ON n.patient_id = s.patient_id AND n.ts = s.ts AND n.parameter_id = 13736
WHERE s.value IS DISTINCT FROM n.last.value"""

# -- upkeep ------------------------------------------------------------------------------------

_APPLIED = """
applied AS (
    SELECT patient_id, coalesce(new_value, '') AS decision FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY edit_seq DESC) AS rn
        FROM decision_edits WHERE field = 'decision') WHERE rn = 1
    UNION ALL
    SELECT patient_id, coalesce(decision, '') FROM registry_decisions
    WHERE patient_id NOT IN (SELECT patient_id FROM decision_edits WHERE field = 'decision'))"""

SAVE_DECISIONS = """WITH
counted AS (SELECT *, max(edit_seq) OVER (PARTITION BY editor) AS saved FROM decision_edits WHERE field = 'decision'),
last AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY saved DESC, edit_seq DESC) AS rn FROM counted)
SELECT patient_id, coalesce(new_value, '') AS decision FROM last WHERE rn = 1
UNION ALL
SELECT patient_id, coalesce(decision, '') FROM registry_decisions WHERE patient_id NOT IN (SELECT patient_id FROM counted)"""

QUARANTINE_RELEASE = f"""WITH {_STORED}
SELECT patient_id, admitted_at, unit_id, status_id, src_seq,
       coalesce(unit_id IN (SELECT unit_id FROM care_units), TRUE)
       AND coalesce(status_id IN (SELECT status_id FROM statuses), TRUE) AS released
FROM admissions
WHERE unit_id NOT IN (SELECT unit_id FROM units) OR status_id NOT IN (SELECT status_id FROM statuses)"""

ERASE_REFUSALS = f"""WITH {_OVERVIEW},
refused AS (SELECT patient_id FROM latest_gc WHERE text_id = 2),
held AS (
    SELECT 'patients' AS entity, patient_id FROM patients
    UNION ALL SELECT 'admissions', patient_id FROM admissions
    UNION ALL SELECT 'general_consents', patient_id FROM general_consents
    UNION ALL SELECT 'unit_consents', patient_id FROM unit_consents
    UNION ALL SELECT 'scores', patient_id FROM scores
    UNION ALL SELECT 'registry_decisions', patient_id FROM registry_decisions)
SELECT entity, count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM refused)) AS removed,
       count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM refused)) AS remaining
FROM held GROUP BY entity"""

SCREENING_LOG = f"""WITH {_COHORT},
recent AS (SELECT patient_id, min(admitted_at) AS t FROM patient_stays WHERE admitted_at >= TIMESTAMP '2026-05-01 00:00:00' GROUP BY 1),
listed AS (SELECT patient_id, min(admitted_at) AS t FROM patient_stays WHERE unit_id IN (1, 46, 48, 49, 50, 51, 68, 69) GROUP BY 1),
coded AS (SELECT patient_id, min(ts) AS t FROM signals WHERE parameter_id = 25671 AND text_id = 1 GROUP BY 1),
verdict AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY edit_seq) AS rn
    FROM decision_edits WHERE field = 'decision' AND new_value IN ('Ja', 'Nein')) WHERE rn = 1),
times AS (
    SELECT c.patient_id, CASE WHEN r.t IS NOT NULL AND l.t IS NOT NULL AND d.t IS NOT NULL THEN greatest(r.t, l.t, d.t) END AS eligible_at
    FROM cohort c LEFT JOIN recent r USING (patient_id) LEFT JOIN listed l USING (patient_id) LEFT JOIN coded d USING (patient_id))
SELECT t.patient_id, t.eligible_at, v.new_value AS decision, v.edited_at AS decided_at, v.editor,
       (epoch_us(v.edited_at) - epoch_us(t.eligible_at)) / 3600000000.0 AS waited_hours
FROM times t LEFT JOIN verdict v USING (patient_id)"""
