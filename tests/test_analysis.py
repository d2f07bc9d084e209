"""The studies of the scored table against plain Python versions of their definitions."""

from __future__ import annotations

import math
import os
import statistics

import numpy as np
import pytest

from jobscope.operators import nearest_profiles, with_mean_ranks
from tests.compare import assert_same_rows, rows_of_spark

QUALITY = {"compensation": 0.20, "physical_sustainability": 0.25, "autonomy": 0.25,
           "career_investment": 0.20, "employment_outlook": 0.05, "age_sustainability": 0.05}
RISK = {"ai_exposure": 0.25, "low_quality": 0.6, "interaction": 0.15}


def same(spark_df, expected, tol=1e-9):
    assert_same_rows(rows_of_spark(spark_df.collect(), spark_df.columns), expected, tol=tol)


def nearest(queries, candidates, k):
    """Every pair compared; profiles are dictionaries."""
    out = []
    for key, own in queries.items():
        found = []
        for other, theirs in candidates.items():
            both = [(own[e], theirs[e]) for e in own if e in theirs and own[e] is not None and theirs[e] is not None]
            if both:
                found.append((round(math.sqrt(sum((a - b) ** 2 for a, b in both) / len(both)), 9), other))
        out += [(key, i + 1, other, d) for i, (d, other) in enumerate(sorted(found)[:k])]
    return out


def test_nearest_profiles_with_gaps_and_ties(spark):
    rng = np.random.default_rng(8)
    sides = []
    for side in "qc":
        sides.append({f"{side}{i}": {f"e{e}": float(v) if v < 4 else None for e, v in enumerate(rng.integers(0, 5, 6)) if rng.random() < 0.6}
                      for i in range(60)})
    frames = [spark.createDataFrame(list(s.items()), "key string, profile map<string,double>") for s in sides]
    want = nearest(*sides, 5)
    same(nearest_profiles(*frames, 5, block_rows=7), want)
    same(nearest_profiles(*frames, 5), want)
    assert nearest_profiles(frames[0], frames[1].limit(0), 5).count() == 0


def mean_ranks(values):
    return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]


def test_mean_ranks_with_ties_and_constants(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", 1.0), ("a", None), ("b", 7.0), ("b", 7.0), ("b", 7.0)]
    got = with_mean_ranks(spark.createDataFrame(rows, "g string, v double"), "g", "v", "r").select("g", "v", "r")
    same(got, [("a", 1.0, 1.5), ("a", 3.0, 3.0), ("a", 1.0, 1.5), ("a", None, None)] + [("b", 7.0, 2.0)] * 3)
