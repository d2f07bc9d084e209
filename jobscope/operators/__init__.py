"""Relational operators (`DataFrame -> DataFrame`) for composite-index analytics.

Order-sensitive operators take an explicit ordering column, since Spark rows
have no intrinsic order; readers attach one (see `jobscope.sources`).
"""

from jobscope.operators.matching import first_containment_match, left_fanout
from jobscope.operators.ordering import (
    first_non_null_per_key,
    first_row_per_key,
    keyed_lookup,
)
from jobscope.operators.profiles import nearest_profiles
from jobscope.operators.ranking import top_k, with_global_position, with_mean_ranks
from jobscope.operators.stats import exact_medians, median_stats, table_stats
from jobscope.operators.storage import ScratchTables, checkpoint_dir, materialize, publish, published, scratch_path

__all__ = [
    "ScratchTables",
    "checkpoint_dir",
    "exact_medians",
    "first_containment_match",
    "first_non_null_per_key",
    "first_row_per_key",
    "keyed_lookup",
    "left_fanout",
    "materialize",
    "median_stats",
    "nearest_profiles",
    "publish",
    "published",
    "scratch_path",
    "table_stats",
    "top_k",
    "with_global_position",
    "with_mean_ranks",
]
