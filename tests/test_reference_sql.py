"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from snapwatch import jobs
from snapwatch.oracles import reference_sql

from conftest import data_dir
from rows import diff, duckdb_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    root = str(data_dir() / folder)
    df = getattr(jobs, f"{name}_job")(spark, root)
    got = spark_rows(df)
    want = duckdb_rows(root, SQL[name])
    assert got == want, diff(got, want)
