"""Optional sources missing, exposure fallback, employment backfill and workbook rules, on
small tables derived from the odd test tables (rows changed or dropped by the test)."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pytest

from jobscope.plans import queries as q


def variant(data_root, scratch, drop=(), edit=None):
    src = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "tables")
    os.makedirs(out)
    for f in os.listdir(src):
        name = f.removesuffix(".parquet")
        if name in drop:
            continue
        if edit and name in edit:
            edit[name](pd.read_parquet(os.path.join(src, f))).to_parquet(os.path.join(out, f), index=False)
        else:
            shutil.copy(os.path.join(src, f), os.path.join(out, f))
    return out


def test_required_source_missing(spark, data_root, scratch):
    tables = variant(data_root, scratch, drop=("job_zones",))
    with pytest.raises(ValueError, match="job_zones"):
        q.quality_index(spark, tables).collect()


def cells_table(spark, cells):
    return spark.createDataFrame(
        [("f.xlsx", 0, r, c, v) for r, c, v in cells], "file string, sheet int, row_idx int, col_idx int, value string"
    )


def test_header_discovery_accumulates_rows(spark):
    from jobscope.plans import prepare

    cells = cells_table(spark, [(1, 2, "25-34"), (2, 4, "55-64")])
    h = prepare.age_header_discovery(cells).first()
    assert (h.header_row, h.title_col, h.young_col, h.mid_col, h.old_col) == (2, 1, 2, 4, None)


def test_age_rows_and_ratios(spark):
    from jobscope.plans import prepare

    # A made-up workbook: header on row 0, three body rows and a total row.
    cells = cells_table(spark, [
        (0, 0, "Occupation"), (0, 1, "25 to 34 years"), (0, 2, "55 to 64 years"), (0, 3, "65 years and over"),
        (1, 0, "A"), (1, 1, "10"), (1, 2, "15"), (1, 3, "5"),
        (2, 0, "B"), (2, 1, "0"), (2, 2, "3"), (2, 3, "1"),
        (3, 0, "C"), (3, 1, "4"),
        (4, 0, "Total, all"), (4, 1, "1,000"), (4, 2, "2"),
        (5, 0, " \t"), (5, 1, "9"),
    ])
    rows = {r.occupation: (r.age_25_34, r.age_55_plus) for r in prepare.age_table_rows(cells).collect()}
    assert rows == {"A": (10.0, 20.0), "B": (None, 4.0), "C": (4.0, 0.0)}
    ratios = {r.occupation: r.age_ratio for r in prepare.age_ratio_by_title(cells).collect()}
    assert ratios == {"A": 2.0, "C": 0.0}


def test_comparisons_without_an_optional_source(spark, data_root, scratch):
    tables = variant(data_root, scratch, drop=("observed_exposure",))
    rows = q.exposure_source_comparison(spark, tables).collect()
    assert rows and all(r.observed_exposure is None and r.observed_risk is None for r in rows)
    tables = variant(data_root, os.path.join(scratch, "other"), drop=("rated_exposure",))
    joined = q.join_keep_left_columns(spark, tables)
    assert joined.count() == q._sources(spark, tables).occupation_data.count() and joined.filter("dv_rating_beta is not null").isEmpty()
