"""Exact nearest neighbours between sparse profiles.

The distance of two profiles takes in only the elements that both have, so no
index of vectors applies. Profiles are dealt into blocks by a hash of their key;
every block of one side meets every block of the other in a row of its own, and
leaves only its few nearest. The rest is a ranking of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Profiles per block, about; a task compares two blocks at a time.
BLOCK_ROWS = 500
DISTANCE_PLACES = 9


def _blocks(profiles: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """`block, profiles`: the profiles of each block as one array, and the number of blocks."""
    profiles = profiles.select("key", "profile")
    blocks = -(-profiles.count() // rows)
    dealt = profiles.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(max(blocks, 1))).cast("int"))
    return dealt.groupBy("block").agg(F.collect_list(F.struct("key", "profile")).alias("profiles")), blocks


def _matrix(profiles: list[dict], places: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order, and their values by element; unknown elements are not a number."""
    profiles = sorted(profiles, key=lambda p: p["key"])
    values = np.full((len(places), len(profiles)), np.nan)
    for i, profile in enumerate(profiles):
        for element, value in profile["profile"]:
            if value is not None:
                values[places[element], i] = value
    return np.array([p["key"] for p in profiles], object), values


def _nearest(queries: list[dict], candidates: list[dict], k: int) -> Iterator[tuple[str, str, float]]:
    elements = {e for side in (queries, candidates) for p in side for e, _ in p["profile"]}
    places = {e: i for i, e in enumerate(sorted(elements))}
    (own, a), (others, b) = _matrix(queries, places), _matrix(candidates, places)
    total, shared = np.zeros((len(own), len(others))), np.zeros((len(own), len(others)), np.int64)
    for x, y in zip(a, b):
        apart = np.square(x[:, None] - y[None, :])
        known = ~np.isnan(apart)
        total += np.where(known, apart, 0.0)
        shared += known
    with np.errstate(invalid="ignore"):
        distance = np.round(np.sqrt(total / shared), DISTANCE_PLACES)
    # Sorting is stable and candidates are in order of their keys; pairs that share nothing come last.
    for i, row in enumerate(np.argsort(distance, axis=1, kind="stable")[:, :k]):
        yield from ((own[i], others[j], float(distance[i, j])) for j in row if shared[i, j])


def nearest_profiles(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The `k` nearest candidates of each query profile: `key, rank, other, distance`.

    Both tables hold `key` (string, unique) and `profile`, a map from elements to
    values. The distance is the root mean squared difference over the elements
    that both have a value for, rounded to nine decimals; ties go to the smaller
    key. Pairs that share no element do not count, so a query can have fewer.
    """
    left, _ = _blocks(queries, block_rows)
    right, blocks = _blocks(candidates, block_rows)
    every = left.select(F.col("profiles").alias("own"), F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block"))
    met = every.join(right, "block").select("own", "profiles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = list(_nearest(batch.column(0)[row].as_py(), batch.column(1)[row].as_py(), k))
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))], ["key", "other", "distance"])

    order = Window.partitionBy("key").orderBy("distance", "other")
    near = met.mapInArrow(compare, "key string, other string, distance double")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("key", "rank", "other", "distance")
