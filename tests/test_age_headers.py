"""Header discovery on small workbooks laid out by hand."""

from __future__ import annotations

from jobscope.plans import prepare

# Made-up workbook cells: (file, sheet, row, column, value).
CELLS = [
    ("a_one_band.xlsx", 0, 2, 0, "Occupation"), ("a_one_band.xlsx", 0, 2, 1, "25 to 34 years"),
    ("a_one_band.xlsx", 0, 3, 0, "Cooks"), ("a_one_band.xlsx", 0, 3, 1, "10"),
    ("b_notes.xlsx", 1, 0, 0, "Notes on the survey"),
    ("c_two_rows.xlsx", 0, 2, 0, "Occupation"), ("c_two_rows.xlsx", 0, 2, 1, "25-34"),
    ("c_two_rows.xlsx", 0, 3, 2, "55-64"), ("c_two_rows.xlsx", 0, 3, 3, "65 and over"),
    ("c_two_rows.xlsx", 0, 4, 0, "Cooks"), ("c_two_rows.xlsx", 0, 4, 1, "10"),
    ("c_two_rows.xlsx", 0, 4, 2, "4"), ("c_two_rows.xlsx", 0, 4, 3, "1"),
]


def test_headers_need_both_bands(spark):
    cells = spark.createDataFrame(CELLS, "file string, sheet int, row_idx int, col_idx int, value string")
    found = {r[0]: tuple(r[1:]) for r in prepare.age_header_discovery(cells).collect()}
    assert found == {
        "a_one_band.xlsx": (None, 0, None, None, None),
        "b_notes.xlsx": (None, 1, None, None, None),
        "c_two_rows.xlsx": (3, 0, 1, 2, 3),
    }
    ratios = [(r.occupation, r.age_ratio) for r in prepare.age_ratio_by_title(cells).collect()]
    assert ratios == [("Cooks", 0.5)]


def test_means_do_not_depend_on_partitioning(spark, odd):
    from jobscope.sources import load_sources

    context = load_sources(spark, odd).work_context
    one, seven = (sorted(prepare.work_context_matrix(context.repartition(n)).collect(), key=lambda r: r.soc) for n in (1, 7))
    assert one == seven
