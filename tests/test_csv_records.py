"""Records of CSV files that many tasks share."""

from __future__ import annotations

import csv
import random

import pytest

from slarisk.sources.csv_records import read_csv_records
from slarisk.sources.exports import csv_fields


@pytest.fixture
def tiny_parts(spark):
    """Parts of a few hundred bytes, so that records lie across them."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _write(path, seed: int, count: int = 200) -> list[list[str]]:
    """Made-up records with quotes, commas and line breaks, some longer than a part."""
    pick = random.Random(seed)
    rows = [["a", "b", "c"]]
    rows += [[str(i), "".join(pick.choices('xy,"\n é', k=pick.choice([0, 3, 20, 900]))), "z"] for i in range(count)]
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=pick.choice(["\n", "\r\n"])).writerows(rows)
    return rows


def test_records_equal_those_of_a_sequential_reader(spark, tiny_parts, tmp_path):
    expected = []
    for seed in range(4):
        expected += _write(tmp_path / f"{seed}.csv", seed)
    records = read_csv_records(spark, str(tmp_path))
    got = records.select(csv_fields("record").alias("f"), "header").collect()
    assert sorted(r.f for r in got) == sorted(expected)
    assert [r.f for r in got if r.header] == [["a", "b", "c"]] * 4


def test_a_large_file_is_shared_by_many_tasks(spark, tiny_parts, tmp_path):
    _write(tmp_path / "one.csv", 9)
    assert spark.read.option("lineSep", "\n").text(str(tmp_path / "one.csv")).rdd.getNumPartitions() > 20
    assert read_csv_records(spark, str(tmp_path / "one.csv")).where("header").count() == 1


def test_unclosed_quote_and_blank_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('h\n\n1\n\n"two\n3\n4')
    got = {r.record for r in read_csv_records(spark, str(tmp_path)).collect()}
    assert got == {"h", "1", '"two\n3\n4'}
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "empty.csv").write_text("")
    assert read_csv_records(spark, str(tmp_path / "b")).count() == 0
