"""Properties of the scored table and its reports that hold on any input.

Scaled scores lie in [0, 1]; the career-viable list is a part of the good-safe
list; the quadrant summary and the end of the cumulative curve both add up to
the employment of the employed rows; and the scored table does not depend on
how many partitions the shuffles use.
"""

from __future__ import annotations

import math
import os

import pytest

from jobscope.plans import reports
from jobscope.plans import queries as q
from tests.compare import assert_same_rows, rows_of_spark

SCALED = [
    "physical_sustainability", "autonomy", "career_investment", "employment_outlook",
    "age_sustainability", "compensation", "quality_index", "low_quality",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def scored(spark, tables):
    return q.scored_occupations(spark, tables)


def test_scaled_scores_lie_in_unit_interval(scored):
    for row in scored.collect():
        for name in SCALED:
            value = row[name]
            assert value is None or -1e-12 <= value <= 1 + 1e-12, (row["soc"], name, value)


def test_career_viable_is_part_of_good_safe(spark, tables):
    viable = [r.title for r in q.career_viable_jobs(spark, tables).collect()]
    safe = [r.title for r in q.good_safe_jobs(spark, tables).collect()]
    remaining = list(safe)
    for title in viable:
        assert title in remaining
        remaining.remove(title)


def test_employment_totals_agree(spark, scored):
    employed = [r.employment for r in scored.collect() if r.employment > 0]
    total = sum(employed)
    summary = reports.quadrant_summary(scored).collect()
    assert sum(r.occupations for r in summary) == len(employed)
    assert math.isclose(sum(r.employment for r in summary), total, abs_tol=len(summary))
    curve = reports.cumulative_employment(scored).orderBy("position").collect()
    assert len(curve) == len(employed)
    if curve:
        assert math.isclose(curve[-1].cum_employment_millions, total / 1e6, rel_tol=1e-9)


def test_scored_table_does_not_depend_on_shuffle_partitions(spark, tables, scored):
    columns = scored.columns
    expected = rows_of_spark(scored.collect(), columns)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = q.scored_occupations(spark, tables)
        actual = rows_of_spark(again.collect(), columns)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(actual, expected, tol=1e-9)
