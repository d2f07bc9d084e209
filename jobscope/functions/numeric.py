"""Numeric expressions: row means, scaling, weighted sums, rounding."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope.functions.util import as_col


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def row_mean_sql(names: Sequence[str]) -> str:
    """SQL text of `row_mean` over plain column names."""
    total = " + ".join(f"coalesce({_quoted(n)}, 0.0D)" for n in names)
    present = " + ".join(f"CAST({_quoted(n)} IS NOT NULL AS INT)" for n in names)
    return f"try_divide({total}, {present})"


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean across columns of one row, skipping nulls; null when all are null."""
    if all(isinstance(c, str) for c in cols):
        return F.expr(row_mean_sql(cols))
    cs = [as_col(c) for c in cols]
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cs])
    present = reduce(lambda a, b: a + b, [c.isNotNull().cast("int") for c in cs])
    return F.try_divide(total, present)


#: Sums of doubles depend on the order of rows; sums of these decimals do not.
EXACT = "DECIMAL(28,18)"


def exact_sum(x: Column | str) -> Column:
    """Sum of a column as a double, the same however the rows are split over tasks."""
    return F.sum(as_col(x).cast(EXACT)).cast("double")


def exact_mean(x: Column | str) -> Column:
    """Mean of a column as a double, the same however the rows are split over tasks."""
    return F.avg(as_col(x).cast(EXACT)).cast("double")


def minmax(x: Column | str, lo: Column, hi: Column) -> Column:
    """`(x - lo) / (hi - lo)`; a constant population (hi = lo) gives 0.5 on every row.

    With an all-null population lo and hi are null and the result is null.
    """
    xc = as_col(x)
    return F.when(hi == lo, F.lit(0.5)).otherwise(F.try_divide(xc - lo, hi - lo))


def minmax_or_neutral(x: Column | str, lo: Column, hi: Column) -> Column:
    """As `minmax`, but 0.5 on every row unless hi > lo (also for an all-null population)."""
    xc = as_col(x)
    return F.when(hi > lo, F.try_divide(xc - lo, hi - lo)).otherwise(F.lit(0.5))


def guarded_share(part: Column | str, other: Column | str) -> Column:
    """`part / (part + other)` when that total is positive, else 0.5 (also for nulls)."""
    a, b = as_col(part), as_col(other)
    total = a + b
    return F.when(total > 0, F.try_divide(a, total)).otherwise(F.lit(0.5))


def weighted_sum(terms: Sequence[tuple[float, Column | str]]) -> Column:
    """Linear combination added left to right; a null term makes the sum null."""
    parts = [F.lit(float(w)) * as_col(c) for w, c in terms]
    return reduce(lambda a, b: a + b, parts)


def capped(x: Column | str, cap: float) -> Column:
    """x, or `cap` where x exceeds it; null stays null."""
    xc = as_col(x)
    return F.when(xc > cap, F.lit(float(cap))).otherwise(xc)


# 2**27 + 1: splits a double into two halves of at most 26 significant bits.
_SPLITTER = 134217729.0


def round_half_even(x: Column | str, places: int) -> Column:
    """Round to `places` decimals, halves to even, on the exact binary value of the double.

    `x * 10**places` may itself round onto a half; the exact rounding error of
    that product (a Dekker two-product) decides which way such a half goes, so
    0.5015 (stored as 0.50149999...) gives 0.501, and 0.0625 gives 0.062.
    """
    xc = as_col(x)
    if places == 0:
        return F.rint(xc)
    k = float(10**places)
    y = xc * F.lit(k)
    c = F.lit(_SPLITTER) * xc
    hi = c - (c - xc)
    lo = xc - hi
    err = (hi * F.lit(k) - y) + lo * F.lit(k)
    down = F.floor(y).cast("double")
    tie = (y - down) == F.lit(0.5)
    scaled = (
        F.when(tie & (err > 0), down + F.lit(1.0))
        .when(tie & (err < 0), down)
        .otherwise(F.rint(y))
    )
    return scaled / F.lit(k)
