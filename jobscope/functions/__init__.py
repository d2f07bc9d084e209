"""Column expressions (`Column -> Column`) used by the occupation jobs.

All of them are built from Spark SQL functions, so they stay inside
whole-stage code generation.
"""

from jobscope.functions.numeric import (
    capped,
    exact_mean,
    exact_sum,
    guarded_share,
    minmax,
    minmax_or_neutral,
    round_half_even,
    row_mean,
    weighted_sum,
)
from jobscope.functions.text import (
    base_code,
    major_group,
    normalize_title,
    parse_number,
    quadrant_label,
    strip_text,
    truncate_label,
)

__all__ = [
    "base_code",
    "capped",
    "exact_mean",
    "exact_sum",
    "guarded_share",
    "major_group",
    "minmax",
    "minmax_or_neutral",
    "normalize_title",
    "parse_number",
    "quadrant_label",
    "round_half_even",
    "row_mean",
    "strip_text",
    "truncate_label",
    "weighted_sum",
]
