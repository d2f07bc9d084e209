"""Streaming aggregates: files arriving in several batches, and a restart, give the batch result."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from jobscope.plans import prepare
from jobscope.sources import load_sources
from jobscope.streaming import (
    context_matrix_from_updates,
    observed_exposure_from_updates,
    run_context_matrix_stream,
    run_observed_exposure_stream,
)
from tests.compare import assert_same_rows, rows_of_spark


def split_table(src, name, folder, parts):
    df = pd.read_parquet(src)
    df = df.sample(frac=1.0, random_state=3).reset_index(drop=True)  # arrival order differs from stored order
    os.makedirs(folder, exist_ok=True)
    size = -(-len(df) // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        df.iloc[i * size:(i + 1) * size].to_parquet(path, index=False)
        paths.append(path)
    return paths


def test_context_stream_restart_matches_batch(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    arriving = os.path.join(scratch, "arriving")
    staged = os.path.join(scratch, "staged")
    paths = split_table(os.path.join(tables, "work_context.parquet"), "work_context", staged, 3)
    os.makedirs(arriving)
    checkpoint, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink")
    # First run sees two files, then stops; the restart sees the third as well.
    for p in paths[:2]:
        os.link(p, os.path.join(arriving, os.path.basename(p)))
    run_context_matrix_stream(spark, arriving, checkpoint, sink).awaitTermination()
    os.link(paths[2], os.path.join(arriving, os.path.basename(paths[2])))
    run_context_matrix_stream(spark, arriving, checkpoint, sink).awaitTermination()
    got = context_matrix_from_updates(spark, sink)
    expected = prepare.work_context_matrix(load_sources(spark, tables).work_context)
    cols = expected.columns
    assert_same_rows(rows_of_spark(got.select(*cols).collect(), cols), rows_of_spark(expected.collect(), cols), tol=1e-9)


def test_exposure_stream_matches_batch(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    folder = os.path.join(scratch, "exposure")
    split_table(os.path.join(tables, "observed_exposure.parquet"), "observed_exposure", folder, 4)
    sink = os.path.join(scratch, "sink")
    run_observed_exposure_stream(spark, folder, os.path.join(scratch, "ckpt"), sink, bytes_per_batch=1).awaitTermination()
    got = observed_exposure_from_updates(spark, sink)
    expected = prepare.observed_exposure_by_soc(load_sources(spark, tables).observed_exposure)
    cols = ["soc", "observed_coverage"]
    assert_same_rows(rows_of_spark(got.collect(), cols), rows_of_spark(expected.collect(), cols), tol=1e-9)


@pytest.mark.parametrize("query", ["streaming_observed_exposure", "streaming_context_matrix"])
def test_streams_read_tables_that_are_folders(spark, data_root, scratch, query):
    from jobscope.plans import queries

    source = {"streaming_observed_exposure": "observed_exposure", "streaming_context_matrix": "work_context"}[query]
    tables = os.path.join(data_root, "odd")
    spark.read.parquet(os.path.join(tables, f"{source}.parquet")).repartition(3).write.parquet(
        os.path.join(scratch, f"{source}.parquet"))
    got, single = (getattr(queries, query)(spark, folder) for folder in (scratch, tables))
    assert got.count() > 0
    assert_same_rows(rows_of_spark(got.collect(), got.columns), rows_of_spark(single.collect(), got.columns), tol=1e-12)
