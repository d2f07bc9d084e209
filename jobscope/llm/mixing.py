"""Mixing sources to target weights by entropy balancing.

Document rates stay as even as possible (least relative entropy, each document
weighing its tokens) while every source supplies its target of tokens. The
solution is an exponential tilt, `rate = exp(multiplier of its source)`, and
the multipliers are found on the convex dual by Newton steps. Rates become
whole copies document by document, largest first, carrying the rounding error
along, so that a source's copies add up to its target as closely as its
documents allow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.text import words
from jobscope.operators import materialize

#: Documents that are rounded together in one task; larger sources are dealt over several such groups.
GROUP_ROWS = 20_000
NEWTON_STEPS = 60


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.size(words(text)).cast("long")


def capped_targets(
    sizes: Mapping[str | None, int], weights: Sequence[float] = (5, 2, 1), cap: float = 3.0
) -> dict[str | None, float]:
    """Share the total of `sizes` among sources by weight, none above `cap` times its own size.

    Sources in code point order, the null source last, take the `weights` in
    turn. What a capped source cannot take is shared again among the others by
    weight, until no target is above its cap. Empty sources get 0.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets = {s: 0.0 for s in names}
    free, left = set(names), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > cap * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in free}
        targets |= {s: cap * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def balanced_rates(totals: DataFrame) -> DataFrame:
    """Add `rate` to a table of `size` and `target` by Newton steps on the dual, all sources at once.

    The dual of one source is `size * exp(m) - target * m`; its gradient over
    its curvature is the step. A source without tokens or target has rate 0.
    """
    ratio = F.col("target") / F.col("size")
    multiplier = F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), lambda m, _: m + ratio * F.exp(-m) - 1)
    return totals.withColumn("rate", F.when((F.col("size") > 0) & (F.col("target") > 0), F.exp(multiplier)).otherwise(0.0))


def _round_group(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for documents of one rate, so that their tokens follow `rate * size`."""
    group = group.sort_values(["size", "turn", "id"], ascending=[False, True, True], kind="stable")
    copies, owed = np.zeros(len(group), np.int64), 0.0
    rate = group["rate"].iat[0]
    low, high = int(np.floor(rate + 1e-9)), int(np.ceil(rate - 1e-9))
    for i, size in enumerate(group["size"].to_numpy()):
        owed += rate * size
        copies[i] = min(high, max(low, round(owed / size))) if size else 0
        owed -= copies[i] * size
    return pd.DataFrame({"id": group["id"], "copies": copies})


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: Sequence[float] = (5, 2, 1), cap: float = 3.0,
) -> DataFrame:
    """Choose how many copies of each document a mix of the same total size takes.

    Returns, per row of `docs`: the key, the source, `size` (words),
    `source_size`, `target` (words wanted from its source) and `copies` (0 up to
    `cap`). Null sources form one source. Texts without words get no copies.
    Rows that repeat a key are one document with equal copies. Reruns agree.
    One total per source passes through the driver.
    """
    sized = materialize(docs.select(
        F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    found = totals.collect()
    targets = capped_targets({r.source: r["size"] for r in found}, weights, cap)
    # As an Arrow table, since Spark starts further Python processes on the executors to read a list.
    table = sized.sparkSession.createDataFrame(pa.table({
        "source": pa.array([r.source for r in found], pa.string()),
        "size": pa.array([r["size"] for r in found], pa.int64()),
        "target": pa.array([targets[r.source] for r in found], pa.float64()),
        "groups": pa.array([-(-r.rows // GROUP_ROWS) for r in found], pa.int64())}))
    rates = balanced_rates(table).select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target", "rate", "groups")
    # One row per source, as collected above.
    rated = sized.join(F.broadcast(rates), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    turn = F.xxhash64(F.lit("turn"), "id")
    dealt = rated.filter("size > 0").dropDuplicates(["id"]).select(
        "id", "source", "size", "rate", turn.alias("turn"), F.pmod(F.xxhash64("id"), "groups").alias("part"))
    copies = dealt.groupBy("source", "part").applyInPandas(
        _round_group, f"id {docs.schema[key].dataType.simpleString()}, copies long")
    return rated.join(copies.withColumnRenamed("id", "of"), F.col("id") == F.col("of"), "left").select(
        F.col("id").alias(key), F.col("source").alias(source), "size", "source_size", "target",
        F.coalesce("copies", F.lit(0)).alias("copies"))
