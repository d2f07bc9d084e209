"""Table-wide statistics that rows read as constants.

An extent or a count is an uncorrelated scalar subquery: Spark computes it once as
a one-row aggregate. No cross join and no
round trip through the driver is involved: Spark plans it as a scalar subquery
whose single row it evaluates before the main stage. Exact medians are found by
bracketing in two small jobs and enter rows as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_stats(df: DataFrame, **aggs: Column) -> Column:
    """One struct-valued scalar subquery holding the named aggregates of `df`.

    Put every statistic a step needs into one call, so the table is scanned once.
    """
    row = df.agg(*[expr.alias(name) for name, expr in aggs.items()])
    return row.select(F.struct(*row.columns).alias("stats")).scalar()


#: Accuracy of the quantile sketches: a rank is off by at most one in so many rows.
SKETCH_ACCURACY = 10_000
#: Distinct values per column among which the driver picks a median.
PICKED_VALUES = 1_000_000


def _medians(df: DataFrame, cols: Sequence[str]) -> list[float | None]:
    """The exact median of each column's non-null values, null for a column without any.

    Two values from a quantile sketch bracket each median. While a bracket can
    still hold too many values, a sketch of its own rows narrows it. Then one
    aggregation counts the rows below each bracket and every value inside it.
    """
    values = [F.col(c).cast("double") for c in cols]
    spans = [(float("-inf"), float("inf"))] * len(cols)
    shares, margin, narrow = [0.5] * len(cols), 2 / SKETCH_ACCURACY, False
    while not narrow:
        held = [F.when(x.between(*span), x) for x, span in zip(values, spans)]
        row = df.agg(*[F.count(x) for x in held], *[
            F.percentile_approx(x, [max(p - margin, 0.0), min(p + margin, 1.0)], SKETCH_ACCURACY) for x, p in zip(held, shares)]).first()
        inside, spans = row[: len(cols)], [tuple(found or (0.0, 0.0)) for found in row[len(cols) :]]
        narrow = max(inside) * 2 * margin <= PICKED_VALUES
        if not narrow:
            row = df.agg(*[F.count_if(x < low) for x, (low, _) in zip(values, spans)],
                         *[F.count_if(x.between(*span)) for x, span in zip(values, spans)], *[F.count(x) for x in values]).first()
            below, held_rows, rows = row[: len(cols)], row[len(cols) : 2 * len(cols)], row[2 * len(cols) :]
            shares = [((n - 1) / 2 - b) / max(h, 1) for n, b, h in zip(rows, below, held_rows)]

    def place(x: Column, low: float, high: float) -> Column:
        return F.when(x < low, float("-inf")).when(x > high, float("inf")).otherwise(x)

    cells = [F.struct(F.lit(i).alias("column"), place(x, *span).alias("x")) for i, (x, span) in enumerate(zip(values, spans))]
    counted = df.select(F.inline(F.array(*cells))).filter("x is not null").groupBy("column", "x").agg(F.count(F.lit(1)).alias("n"))
    found: list[dict[float, int]] = [{} for _ in cols]
    for r in counted.collect():  # at most PICKED_VALUES per column, and one on each side
        found[r["column"]][r.x] = r.n
    return [_middle(sorted(counts.items())) for counts in found]


def _middle(counts: list[tuple[float, int]]) -> float | None:
    """The median of sorted values given with their counts."""
    rows, seen, middle = sum(n for _, n in counts), 0, []
    for x, n in counts:
        middle += [x for rank in ((rows - 1) // 2, rows // 2) if seen <= rank < seen + n]
        seen += n
    return sum(middle) / 2 if middle else None


def exact_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding, per column of `cols`, the exact median of its non-null values.

    An even count averages the two middle values; a column with no values gives
    null. No task holds or sorts a whole column.
    """
    found = _medians(df, cols)
    return df.sparkSession.range(1).select(*[F.lit(m).cast("double").alias(c) for m, c in zip(found, cols)])


def median_stats(df: DataFrame, **named: str) -> Column:
    """A struct of exact medians, computed at once: field `name` is the median of column `named[name]`."""
    found = _medians(df, list(named.values()))
    return F.struct(*[F.lit(m).cast("double").alias(name) for m, name in zip(found, named)])
