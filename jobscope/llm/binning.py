"""Binned training tables for models that are grown from counts.

Numeric features are replaced by the number of thresholds below their value.
Rows with equal bins become one row with summed columns, so a learner's every
question to the data is a small grouped aggregate, whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.operators import materialize

#: Quantiles that serve as thresholds; the tails are finer, since rejected rows are few.
QUANTILES = [0.01, 0.02, 0.03, 0.05, 0.07, *[i / 20 for i in range(2, 19)], 0.93, 0.95, 0.97, 0.98, 0.99]

Condition = tuple[str, bool, float]  # feature, whether above, threshold


def holds(condition: Condition) -> Column:
    """A condition on raw feature columns."""
    name, above, threshold = condition
    return F.col(name) > threshold if above else F.col(name) <= threshold


def _bin(value: Column, thresholds: list[float]) -> Column:
    """How many of the thresholds lie below the value."""
    return F.size(F.filter(F.lit(thresholds).cast("array<double>"), lambda t: value > t))


class BinnedTable:
    """Distinct combinations of binned features with summed columns."""

    def __init__(self, rows: DataFrame, features: Sequence[str], sums: Mapping[str, Column]):
        quantiles = rows.agg(*[F.percentile_approx(f, QUANTILES, 10_000).alias(f) for f in features]).first()
        self.features = list(features)
        self.thresholds = {f: sorted(set(quantiles[f] or [])) for f in features}
        bins = [_bin(F.col(f), self.thresholds[f]).alias(f) for f in features]
        self.cells = materialize(
            rows.select(*bins, *[c.alias(n) for n, c in sums.items()]).groupBy(*features).agg(
                *[F.sum(n).alias(n) for n in sums]), "cells")

    def holds(self, condition: Condition) -> Column:
        """A condition on the binned columns of `cells`."""
        name, above, threshold = condition
        rank = self.thresholds[name].index(threshold)
        return F.col(name) > rank if above else F.col(name) <= rank

    def splits(self, cells: DataFrame, sums: Sequence[str], node: Column | None = None) -> dict[int, dict[Condition, tuple]]:
        """Per node, the sums on the lower side of every threshold, and in total under None.

        The result has one entry per node, feature and threshold.
        """
        node = F.lit(0) if node is None else node
        slots = F.array(*[F.struct(F.lit(i).alias("f"), F.col(f).alias("bin")) for i, f in enumerate(self.features)])
        counted = cells.select(node.alias("node"), F.explode(slots).alias("slot"), *sums).groupBy(
            "node", "slot.f", "slot.bin").agg(*[F.sum(s).alias(s) for s in sums]).collect()
        out: dict[int, dict] = {}
        for i, name in enumerate(self.features):
            for n in {r.node for r in counted}:
                rows = [r for r in counted if r.node == n and r.f == i]
                found = out.setdefault(n, {})
                found[None] = tuple(sum(r[s] for r in rows) for s in sums)
                for rank, threshold in enumerate(self.thresholds[name]):
                    found[name, False, threshold] = tuple(sum(r[s] for r in rows if r.bin <= rank) for s in sums)
        return out
