"""The writing jobs: landing, tables, reports, and reruns that reproduce their outputs."""

from __future__ import annotations

import glob
import os

import pytest

from jobscope.operators import published, storage
from jobscope.plans import jobs, queries, reports


def folder_text(spark, path):
    """The text of the published version of an output."""
    path = published(spark, path)
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_land_raw_sources(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    summary = {r.source: (r.rows, r.usable) for r in jobs.land_raw_sources(spark, tables, scratch).collect()}
    assert summary["work_context"][1] and summary["work_context"][0] > 0
    assert set(summary) == {
        "occupation_data", "work_context", "work_activities", "abilities", "job_zones", "oes_wages",
        "occupation_crosswalk", "employment_projections", "age_cells", "observed_exposure", "rated_exposure"}
    landed = spark.read.parquet(published(spark, os.path.join(scratch, jobs.LANDED, "oes_wages")))
    assert "_ord" in landed.columns
    assert landed.count() == summary["oes_wages"][0]


def test_publish_counts_match_files(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    counts = {r.report: r.rows for r in jobs.publish_score_reports(spark, tables, scratch).collect()}
    assert counts["total_population_risk"] == 1
    for name, n in counts.items():
        lines = folder_text(spark, os.path.join(scratch, jobs.REPORTS, name)).splitlines()
        assert len(lines) - 1 == n, name


def test_missing_required_source_fails(spark, data_root, scratch):
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with pytest.raises(ValueError):
        jobs.land_raw_sources(spark, empty, os.path.join(scratch, "out"))


@pytest.mark.parametrize("name", ["good_safe_jobs", "career_viable_jobs"])
def test_reports_without_a_row_limit_are_written_by_several_tasks(spark, scratch, monkeypatch, name):
    monkeypatch.setattr(queries, "_scored", lambda *_: None)
    monkeypatch.setattr(reports, name, lambda _: spark.range(0, 100, 1, 4))
    getattr(queries, name)(spark, scratch)
    written = spark.read.csv(published(spark, f"{jobs.default_output_dir(spark, scratch)}/{jobs.REPORTS}/{name}"), header=True)
    assert written.count() == 100 and len(written.inputFiles()) == 4


def test_a_stopped_run_leaves_the_old_table(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "table")
    with pytest.raises(FileNotFoundError):
        published(spark, path)
    jobs.write_table(spark.range(3), path)

    def stop(*_):
        raise KeyboardInterrupt

    # Everything is written, but the run stops before the switch.
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "_hadoop_path", stop)
        jobs.write_table(spark.range(5), path)
    assert len([d for d in os.listdir(path) if os.path.isdir(os.path.join(path, d))]) == 2
    assert spark.read.parquet(published(spark, path)).count() == 3
    jobs.write_table(spark.range(7), path)
    assert jobs.read_written_table(spark, path).count() == 7
