"""Keep-first, first-non-null and last-wins lookups under an explicit order.

All of them are grouped aggregates (`min_by` / `max_by`), so Spark combines
partial results map-side: a key that holds a third of all rows is reduced in
every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], keep_order_as: str | None = None
) -> DataFrame:
    """The whole first row of each key in `order`, nulls included.

    Returns `keys + cols` (and the winning order value as `keep_order_as`).
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_first")
    aggs = [picked]
    if keep_order_as:
        aggs.append(F.min(order).alias(keep_order_as))
    out = df.groupBy(*keys).agg(*aggs)
    fields = [F.col(f"_first.{c}").alias(c) for c in cols]
    extra = [keep_order_as] if keep_order_as else []
    return out.select(*keys, *fields, *extra)


def first_non_null_per_key(
    df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]
) -> DataFrame:
    """For each column on its own, its first non-null value per key in `order`.

    Values of one output row may come from different input rows.
    """
    aggs = [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
        for c in cols
    ]
    return df.groupBy(*keys).agg(*aggs)


def keyed_lookup(
    df: DataFrame, key: str, value: str, order: str, position_as: str | None = None
) -> DataFrame:
    """A map from `key` to `value` in which a repeated key keeps its last value.

    With `position_as`, the key's first position in `order` is kept as well, as
    a dict built by successive assignment would keep it. Null keys are dropped.
    """
    aggs = [F.max_by(F.col(value), F.col(order)).alias(value)]
    if position_as:
        aggs.append(F.min(order).alias(position_as))
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
