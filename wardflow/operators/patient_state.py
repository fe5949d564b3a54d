"""The worklist as a mergeable state: one row per patient, updated from new rows alone.

The state holds what the worklist shows of a patient (the first demographics, the newest
admission, consents and score) and which cohort criteria the patient has met. Two states of a
patient merge column by column, so a batch costs what the batch and the touched patients cost,
whatever history lies behind them, and nobody needs a backfill on joining the cohort.

Rows must come in arrival order across batches (``src_seq``), in any order within one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.times import cut_to_second, ntz_literal
from wardflow.operators.shape import plain_number
from wardflow.presets import Preset

ID = "patient_id"
_L, _S, _TS, _B = T.LongType(), T.StringType(), T.TimestampNTZType(), T.BooleanType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields.items()])


STATE = _struct(
    patient_id=_L, since=_B, in_units=_B, has_code=_B,
    person=_struct(src_seq=_L, birth_date=T.DateType(), last_name=_S, first_name=_S),
    admission=_struct(admitted_at=_TS, src_seq=_L, case_no=_S, unit_id=_L, bed_id=_L, status_id=_L),
    general_consent=_struct(ts=_TS, before=_L, code=_L),
    unit_consent=_struct(ts=_TS, before=_L, code=_L),
    score=_struct(ts=_TS, before=_L, value=T.DoubleType()),
    score_at=_TS,
    blanks=T.ArrayType(_TS),
)
CELLS = _struct(score=T.DoubleType(), block=_L, patients=_L)
#: Patients whose ids lie in one range of this length are ranked together.
BLOCK = 100_000


def _filled(df: DataFrame) -> DataFrame:
    """``df`` with every column of the state, NULL where it has none."""
    return df.select(*(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in STATE))


def _merged() -> list[Column]:
    """How the rows of a patient become one. ``before`` is the negated arrival, so that the first
    arrival of a second counts."""
    newest = F.max("score")
    return [
        *(F.max(c).alias(c) for c in ("since", "in_units", "has_code")),
        F.min("person").alias("person"),
        *(F.max(c).alias(c) for c in ("admission", "general_consent", "unit_consent")),
        newest.alias("score"),
        F.max("score_at").alias("score_at"),
        F.flatten(F.collect_list("blanks")).alias("blanks"),
    ]


def merge_states(rows: DataFrame) -> DataFrame:
    """One state per patient from any number of them."""
    later = F.filter("blanks", lambda t: F.col("score").isNull() | (t > F.col("score.ts")))
    return rows.groupBy(ID).agg(*_merged()).withColumn("blanks", later).select(*STATE.fieldNames())


def state_of(stays: DataFrame, signals: DataFrame, preset: Preset, known: DataFrame) -> DataFrame:
    """What new rows say about their patients, in the form of a state. ``known`` holds the states so
    far: a second whose first score was empty stays empty, whatever arrives for it later."""
    rules, second = preset.cohort, cut_to_second("ts")
    people = stays.where(F.col(ID).isNotNull()).groupBy(ID).agg(
        F.max(F.coalesce(F.col("admitted_at") >= ntz_literal(rules.since), F.lit(False))).alias("since"),
        F.max(F.coalesce(F.col("unit_id").isin(list(rules.units)), F.lit(False))).alias("in_units"),
        F.min(F.struct("src_seq", "birth_date", "last_name", "first_name")).alias("person"),
        F.max(F.struct(cut_to_second("admitted_at").alias("admitted_at"), "src_seq", "case_no", "unit_id", "bed_id", "status_id")).alias("admission"),
    )
    coded = (F.col("parameter_id") == rules.diagnosis_parameter) & F.col("text_id").isin(list(rules.diagnosis_codes))
    reading = F.struct(second.alias("ts"), (-F.col("src_seq")).alias("before"), F.col("text_id").alias("code"))
    newest = lambda parameter: F.max(F.when((F.col("parameter_id") == parameter) & F.col("ts").isNotNull(), reading))
    signals = signals.where(F.col(ID).isNotNull())
    codes = signals.groupBy(ID).agg(
        F.max(F.coalesce(coded, F.lit(False))).alias("has_code"),
        newest(preset.general_consent_parameter).alias("general_consent"),
        newest(preset.unit_consent_parameter).alias("unit_consent"),
    )
    scores = signals.where((F.col("parameter_id") == preset.score_parameter) & F.col("ts").isNotNull())
    firsts = scores.groupBy(ID, second.alias("ts")).agg(F.max(F.struct((-F.col("src_seq")).alias("before"), plain_number("value").alias("value"))).alias("first"))
    firsts = firsts.join(known.select(ID, F.explode("blanks").alias("ts")), [ID, "ts"], "left_anti")
    empty = F.col("first.value").isNull()
    scored = firsts.groupBy(ID).agg(
        F.max(F.when(~empty, F.struct("ts", "first.before", "first.value"))).alias("score"),
        F.max("ts").alias("score_at"),
        F.collect_list(F.when(empty, F.col("ts"))).alias("blanks"),
    )
    return _filled(people).unionByName(_filled(codes)).unionByName(_filled(scored))


def member() -> Column:
    """Whether a patient has met every criterion."""
    return F.coalesce(F.col("since") & F.col("in_units") & F.col("has_code"), F.lit(False))


def latest_values(states: DataFrame) -> DataFrame:
    """The cohort's patients with the columns that the overview is made from."""
    return states.where(member()).select(
        ID, "person.birth_date", "person.last_name", "person.first_name",
        "admission.admitted_at", "admission.case_no", "admission.unit_id", "admission.bed_id", "admission.status_id",
        F.col("score.value").alias("score"), "score_at",
        F.col("general_consent.code").alias("general_code"), F.col("unit_consent.code").alias("unit_code"),
    )


def rank_cells(states: DataFrame, home: Column) -> DataFrame:
    """How many of the cohort's patients have each score, by range of ids; ``home`` keeps apart the
    parts of the states that are counted separately."""
    cell = F.col("score.value").alias("score"), F.floor(F.col(ID) / BLOCK).alias("block"), home.alias("home")
    return states.where(member()).groupBy(*cell).agg(F.count(F.lit(1)).alias("patients"))


def with_rank(df: DataFrame, cells: DataFrame, name: str = "pos") -> DataFrame:
    """Add each patient's position by score (lowest first, none last), then id, from the counted
    ``cells``: only patients of the same score and range of ids are compared with each other."""
    order = [F.col("score").asc_nulls_last(), F.col("block")]
    sums = cells.groupBy("score", "block").agg(F.sum("patients").alias("patients"))
    before = F.sum("patients").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select(F.col("score").alias("__score"), F.col("block").alias("__of"), F.coalesce(before, F.lit(0)).alias("__before"))
    rows = df.withColumn("__block", F.floor(F.col(ID) / BLOCK))
    within = F.row_number().over(Window.partitionBy("score", "__block").orderBy(ID))
    joined = rows.withColumn("__row", within).join(offsets, F.col("score").eqNullSafe(F.col("__score")) & (F.col("__block") == F.col("__of")))
    return joined.withColumn(name, F.col("__before") + F.col("__row")).drop("__score", "__of", "__before", "__block", "__row")

