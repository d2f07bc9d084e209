"""Top-k lists and global positions / running totals without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.storage import materialize


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows in `order`: each task keeps its own k best, then one merge."""
    return df.orderBy(*order).limit(k)


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    position: str = "position",
    running_sum: tuple[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based position in a global order, and optionally a running total.

    The rows are range-partitioned on the order and written once, which fixes
    which range each row fell into. Per-range counts and sums (one row per
    range) give each range its offset; positions and running totals are then
    computed inside each range by a window partitioned on the range. No step
    sends all rows to one task. `running_sum` is `(input column, output column)`.
    `order` must be a total order (end it with a unique key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()), "ranged"
    )
    sums = [F.count(F.lit(1)).alias("_n")]
    if running_sum:
        sums.append(F.coalesce(F.sum(running_sum[0]), F.lit(0.0)).alias("_s"))
    per_range = ranged.groupBy("_range").agg(*sums)
    # One row per range: the offsets window spans at most `n` rows.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_s0")] if running_sum else []),
    )
    inside = Window.partitionBy("_range").orderBy(*order)
    local = ranged.withColumn("_rn", F.row_number().over(inside))
    if running_sum:
        local = local.withColumn(
            "_rs",
            F.sum(running_sum[0]).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    out = local.join(F.broadcast(offsets), "_range")
    out = out.withColumn(position, (F.col("_n0") + F.col("_rn") - 1).cast("long"))
    if running_sum:
        out = out.withColumn(running_sum[1], F.col("_s0") + F.coalesce(F.col("_rs"), F.lit(0.0)))
    return out.drop("_range", "_rn", "_rs", "_n0", "_s0")


def with_mean_ranks(df: DataFrame, group: str, value: str, rank: str) -> DataFrame:
    """Add the 1-based rank of `value` within each group; equal values share their mean rank, nulls have none.

    Distinct values are counted first, and positions come from their running
    count in range partitions, so a group of all rows is never in one task.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).cast("double").alias("_k"))
    placed = materialize(
        with_global_position(counts, [F.asc(group), F.asc(value)], "_at", running_sum=("_k", "_upto")).drop("_at"), "ranks")
    starts = placed.groupBy(group).agg(F.min(F.col("_upto") - F.col("_k")).alias("_start"))
    ranks = placed.join(starts, group).select(
        group, value, (F.col("_upto") - F.col("_start") - (F.col("_k") - 1) / 2).alias(rank))
    return df.join(ranks, [group, value], "left")
