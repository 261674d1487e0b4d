"""Check each job that has equivalent SQL against DuckDB on the sample tables."""

from pathlib import Path

import duckdb
import pytest

from bookend.catalog import JOBS
from bookend.crosscheck import equivalent_sql
from tests.support import results


@results.job(data="sf0.01")
@pytest.mark.parametrize("job", list(filter(equivalent_sql, JOBS.values())))
def test_job_matches_equivalent_sql(job, data, data_folder, result):
    with duckdb.connect() as conn:
        for table_path in Path(data_folder(data)).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = results.to_named_tuples(
            conn.sql(equivalent_sql(job)).to_arrow_table()
        )
    assert result.rows[0]._fields == expected[0]._fields
    results.assert_rows(result, expected)
