"""Tickets from CSV files and models from JSON files."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from data_folders import data_dir
from slarisk.sources import exports
from slarisk.sources.files import read_model_file, read_ticket_csv
from slarisk.sources.models import load_tree_models

NEEDED = list(exports.NEEDED_COLUMNS)


def _good(i: int) -> dict:
    return {"ticket_id": str(i), "ID_Building": str(3 + i % 4), "Urgency": "Urgency", "urgency_level": "1",
            "macro_category": "el", "Management": "FM0" + str(i % 3), "SLA_hours": "12.0", "opening_month": "5",
            "month_sin": "0.5", "month_cos": "-0.8660254037844387", "dow_sin": "0", "dow_cos": "1",
            "hour_sin": "1", "hour_cos": "0", "delay_hours": str(i / 4 - 2), "is_delayed": "1.0" if i % 2 else "False"}


def test_csv_binds_by_name_and_drops_bad_records(spark, tmp_path):
    header = list(reversed(NEEDED)) + ["Notes"]
    # Made-up records, some deliberately malformed.
    records = [_good(i) for i in range(1, 9)]
    records[1]["Management"] = "NA"
    records[2]["Notes"] = 'multi-line, "quoted"\nnote'
    records[3]["SLA_hours"] = "n/d"
    records[4]["ticket_id"] = ""
    path = tmp_path / "tickets.csv"
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in records:
            w.writerow([r.get(h, "") for h in header])
    got = read_ticket_csv(spark, str(path), bad_records="drop")
    with pytest.raises(Exception, match="malformed ticket record"):
        read_ticket_csv(spark, str(path)).collect()
    # The same records as export lines: one CSV record per line row, header first.
    with open(path, newline="") as fh:
        parsed_rows = list(csv.reader(fh))
    lines = []
    for n, row in enumerate(parsed_rows):
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(row)
        lines.append((1, n, out.getvalue()))
    df = spark.createDataFrame(lines, "export_id bigint, line_no int, line string")
    expected = exports.accepted_records(exports.parse_export_lines(df)).drop("export_id", "line_no")
    assert got.columns == expected.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], "csv")
    assert got.count() == 6
    assert got.where(F.col("ticket_id") == 2).first()["management"] is None


def test_csv_without_ticket_ids(spark, tmp_path):
    header = [h for h in NEEDED if h != "ticket_id"]
    path = tmp_path / "closed.csv"
    with open(path, "w", newline="") as fh:
        w = csv.DictWriter(fh, header, extrasaction="ignore")
        w.writeheader()
        w.writerows([_good(1), _good(2), _good(2)])
    got = read_ticket_csv(spark, str(path)).collect()
    assert sorted(r["delay_hours"] for r in got) == [-1.75, -1.5, -1.5]
    ids = {r["ticket_id"] for r in got}
    assert len(ids) == 3 and None not in ids


def test_csv_missing_column_fails(spark, tmp_path):
    path = tmp_path / "short.csv"
    with open(path, "w", newline="") as fh:
        csv.writer(fh).writerow([h for h in NEEDED if h != "SLA_hours"])
    with pytest.raises(ValueError):
        read_ticket_csv(spark, str(path))


def test_model_file_reads_like_the_documents_table(spark, tmp_path):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/model_documents.parquet")
    row = docs.where((F.col("model_name") == "delay_regressor") & (F.col("version") == 1)).first()
    path = tmp_path / "regressor.json"
    path.write_text(row["document"])
    from_file = load_tree_models(read_model_file(spark, str(path), "delay_regressor", 1))
    from_table = load_tree_models(docs.where((F.col("model_name") == "delay_regressor") & (F.col("version") == 1)))
    assert_same_rows([tuple(r) for r in from_file.collect()], [tuple(r) for r in from_table.collect()], "model file")
