"""Every report with a SQL statement of its result matches it, computed by DuckDB."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tiffin import jobs

SQL_DIRS = [Path(jobs.__file__).parent / "plans" / "sql", Path(jobs.__file__).parent / "operators" / "sql"]
SQL_FILES = {p.stem: p for d in SQL_DIRS for p in d.glob("*.sql")}
NAMES = sorted(SQL_FILES)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, name, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    df = getattr(jobs, name)(spark, folder)
    names, expected = duckdb_rows(folder, SQL_FILES[name].read_text())
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], expected)
