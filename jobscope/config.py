"""Weights, thresholds and survey element groups of the quality and risk indices."""

from __future__ import annotations

from dataclasses import dataclass

# Work-context elements (scale CX) that make up physical toll.
POSTURE_ELEMENTS = (
    "4.C.2.d.1.b",  # spend time standing
    "4.C.2.d.1.c",  # climbing ladders, scaffolds, poles
    "4.C.2.d.1.d",  # walking or running
    "4.C.2.d.1.e",  # kneeling, crouching, stooping, crawling
    "4.C.2.d.1.f",  # keeping or regaining balance
    "4.C.2.d.1.h",  # bending or twisting the body
    "4.C.2.d.1.i",  # making repetitive motions
)
HAZARD_ELEMENTS = (
    "4.C.2.b.1.a",  # noise
    "4.C.2.b.1.b",  # temperature
    "4.C.2.b.1.d",  # contaminants
    "4.C.2.b.1.e",  # cramped work space
    "4.C.2.b.1.f",  # whole body vibration
    "4.C.2.c.1.a",  # radiation
    "4.C.2.c.1.b",  # disease or infections
    "4.C.2.c.1.c",  # high places
    "4.C.2.c.1.d",  # hazardous conditions
    "4.C.2.c.1.e",  # hazardous equipment
    "4.C.2.c.1.f",  # burns, cuts, bites, stings
)
EQUIPMENT_ELEMENTS = ("4.C.2.e.1.d", "4.C.2.e.1.e")  # protective equipment worn
SITTING_ELEMENT = "4.C.2.d.1.a"  # spend time sitting; lowers the toll

# Autonomy: freedom to make decisions, determine tasks, decision frequency
# (scaled directly); repetition and pace set by equipment (scaled inversely).
AUTONOMY_DIRECT = ("4.C.3.a.4", "4.C.3.b.8", "4.C.3.a.2.b")
AUTONOMY_INVERSE = ("4.C.3.b.7", "4.C.3.d.3")

# The 26 work-context elements of the context matrix, in column order.
CONTEXT_ELEMENTS = (
    POSTURE_ELEMENTS + HAZARD_ELEMENTS + EQUIPMENT_ELEMENTS + (SITTING_ELEMENT,)
    + AUTONOMY_DIRECT + AUTONOMY_INVERSE
)
CONTEXT_SCALE = "CX"

# Work activities: cognitive groups by prefix, physical activities by id.
COGNITIVE_PREFIXES = ("4.A.1.", "4.A.2.")
PHYSICAL_ACTIVITIES = ("4.A.3.a.1", "4.A.3.a.2")  # general physical; handling objects

STRENGTH_ELEMENT = "1.A.3.a.3"  # dynamic strength ability

# Summary rows of the projection table and of the age workbook.
PROJECTION_SUMMARY_PATTERN = "(?i)Total|occupations$"
AGE_SUMMARY_PATTERN = "(?i)Total|occupations"

# Header cues of the age workbook, matched on lower-cased cell text.
AGE_YOUNG_CUES = ("25 to 34", "25-34")
AGE_MID_CUES = ("55 to 64", "55-64")
AGE_OLD_CUES = ("65 years", "65 and")
AGE_TITLE_CUE = "occupation"
AGE_HEADER_SCAN_ROWS = 10
AGE_DEFAULT_TITLE_COL = 1


def context_column(element_id: str) -> str:
    """Column name of a context element in the wide matrix: dots become underscores."""
    return "e_" + element_id.replace(".", "_")


@dataclass(frozen=True)
class IndexWeights:
    """Weights and cut-offs of the quality index, the risk index and the reports."""

    compensation: float = 0.20
    physical_sustainability: float = 0.25
    autonomy: float = 0.25
    career_investment: float = 0.20
    employment_outlook: float = 0.05
    age_sustainability: float = 0.05
    sitting_relief: float = 0.2
    risk_exposure: float = 0.25
    risk_low_quality: float = 0.6
    risk_interaction: float = 0.15
    trapped_exposure_below: float = 0.3
    residual_exposure_above: float = 0.2
    residual_exposure_below: float = 0.7
    trapped_zone_at_most: int = 2
    quadrant_cut: float = 0.5
    trapped_top: int = 30
    residual_top: int = 50
    risk_top: int = 15
    exemplars_per_quadrant: int = 2
    residual_labels: int = 5
    residual_min_employment: float = 1000.0
    label_chars: int = 22
    point_size_cap: float = 500.0
    residual_size_cap: float = 300.0


DEFAULT_WEIGHTS = IndexWeights()
