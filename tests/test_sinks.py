"""Written tables: a run replaces the last one only when complete, and leaves its result readable."""

from __future__ import annotations

import pytest

from slarisk.sinks import read_table, write_table


def test_earlier_results_stay_readable_and_broken_runs_dont_count(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    first = write_table(spark.range(3), path)
    second = write_table(spark.range(5), path)
    (tmp_path / "table" / "run=3").mkdir()  # a run that broke off
    assert (first.count(), second.count(), read_table(spark, path).count()) == (3, 5, 5)
    assert write_table(spark.range(7), path).columns == ["id"]
    assert read_table(spark, path).count() == 7
