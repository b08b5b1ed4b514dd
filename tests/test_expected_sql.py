"""Every job with expected-result SQL returns the rows its SQL states, on clean and dirty data."""

from __future__ import annotations

import duckdb
import pytest

from compare import assert_same_rows
from data_folders import data_dir
from slarisk import jobs
from slarisk.expected_sql import all_expected_sql, expected_sql

TABLES = ("tickets", "buildings", "requests", "export_lines", "model_documents")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(all_expected_sql()))
def test_job_matches_expected_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    columns, expected = duckdb_rows(path, expected_sql(name))
    assert df.columns == columns, f"{name}: {df.columns} != {columns}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, f"{name} on {folder}")
