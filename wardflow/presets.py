"""Screening preset for intensive-care patients with traumatic brain injury.

Every constant the screening rules need lives here, so that a different registry can
reuse the engine by building its own preset. The values below must stay exactly as the
registry defines them; they are stated in natural order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Earliest admission time that makes a patient eligible (inclusive).
EARLIEST_ADMISSION = dt.datetime(2026, 5, 1, 0, 0, 0)

# Care units whose patients are screened.
LISTED_UNITS = (1, 46, 48, 49, 50, 51, 68, 69)

# Signal parameters of the warehouse's entity-attribute-value fact table.
DIAGNOSIS_PARAMETER = 25671  # coded diagnosis
DIAGNOSIS_CODE = 1  # the target diagnosis: traumatic brain injury
GENERAL_CONSENT_PARAMETER = 10480  # coded general consent
UNIT_CONSENT_PARAMETER = 25583  # coded consent of the care unit
SCORE_PARAMETER = 13736  # Glasgow Coma Scale score (numeric)

# Consent codes that count as "consent given".
GENERAL_CONSENT_GIVEN = (1,)
UNIT_CONSENT_GIVEN = (2, 4)

# Admission statuses: (status_id, label). A fixed list, not read from the warehouse.
ADMISSION_STATUSES = (
    (1, "Geplante Aufnahme"),
    (2, "Aufnahme"),
    (4, "Anaesthesie"),
    (6, "Verfügbar"),
    (7, "Geschlossen"),
)

# Late-data overlap: an incremental pass re-reads this much before its cursor.
OVERLAP = dt.timedelta(minutes=10)

# Reference date for ages in reports.
AS_OF = dt.date(2026, 7, 1)

# Review decisions as stored by the review screen.
DECISION_PENDING = ""
DECISION_INCLUDED = "Ja"
DECISION_EXCLUDED = "Nein"


@dataclass(frozen=True)
class CohortRules:
    """The three eligibility criteria; a patient must meet all of them."""

    since: dt.datetime = EARLIEST_ADMISSION
    units: tuple[int, ...] = LISTED_UNITS
    diagnosis_parameter: int = DIAGNOSIS_PARAMETER
    diagnosis_codes: tuple[int, ...] = (DIAGNOSIS_CODE,)


@dataclass(frozen=True)
class SeriesSpec:
    """One time series cut from the signal fact table and stored keyed by (patient, second)."""

    name: str
    parameter: int
    kind: str  # "code": keeps text_id; "number": keeps value as double
    codes: str | None = None  # stored lookup with the labels of a coded series

    @property
    def value_column(self) -> str:
        return "text_id" if self.kind == "code" else "value"


GENERAL_CONSENTS = SeriesSpec("general_consents", GENERAL_CONSENT_PARAMETER, "code", "general_consent_codes")
UNIT_CONSENTS = SeriesSpec("unit_consents", UNIT_CONSENT_PARAMETER, "code", "unit_consent_codes")
SCORES = SeriesSpec("scores", SCORE_PARAMETER, "number")
SERIES = (GENERAL_CONSENTS, UNIT_CONSENTS, SCORES)


@dataclass(frozen=True)
class Preset:
    """Everything a sync pass and the worklist need besides the data."""

    cohort: CohortRules = field(default_factory=CohortRules)
    series: tuple[SeriesSpec, ...] = SERIES
    statuses: tuple[tuple[int, str], ...] = ADMISSION_STATUSES
    general_consent_parameter: int = GENERAL_CONSENT_PARAMETER
    unit_consent_parameter: int = UNIT_CONSENT_PARAMETER
    score_parameter: int = SCORE_PARAMETER
    overlap: dt.timedelta = OVERLAP
    as_of: dt.date = AS_OF


TBI_SCREENING = Preset()
