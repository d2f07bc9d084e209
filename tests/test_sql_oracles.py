"""Each query that has a DuckDB SQL file beside it returns the same rows as that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from jobscope.plans import queries
from tests.compare import assert_same_rows, duckdb_views, rows_of_pandas, rows_of_spark

SQL_DIR = Path(queries.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, folder, name):
    tables = str(Path(data_root) / folder)
    result = getattr(queries, name)(spark, tables)
    columns = result.columns
    expected = duckdb_views(tables).execute((SQL_DIR / f"{name}.sql").read_text()).df()
    assert list(expected.columns) == columns
    assert_same_rows(rows_of_spark(result.collect(), columns), rows_of_pandas(expected, columns), tol=1e-9)
