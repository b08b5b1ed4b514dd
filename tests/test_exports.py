"""CSV export ingestion against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from data_folders import data_dir
from slarisk.sources import exports

NEEDED = list(exports.NEEDED_COLUMNS)
MISSING = {"", "NA", "N/A", "NaN", "None", "null"}
FLAGS = {"0": 0, "1": 1, "0.0": 0, "1.0": 1, "False": 0, "True": 1}


def _record(values: dict, header: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow([values.get(h, "") for h in header])
    return out.getvalue()


def export_lines(spark):
    """Two made-up export files: the first with reordered and extra columns and some
    deliberately malformed records, the second missing a needed column."""
    good = {"ticket_id": "11", "ID_Building": "3", "Urgency": "Emergency", "urgency_level": "2",
            "macro_category": "el", "Management": "FM01", "SLA_hours": "1.0", "opening_month": "6",
            "month_sin": "0.5", "month_cos": "-0.5", "dow_sin": "0", "dow_cos": "1", "hour_sin": "1e-3",
            "hour_cos": "-1", "delay_hours": "2.25", "is_delayed": "True", "Notes": "ok"}
    header = list(reversed(NEEDED)) + ["Notes", "Zone"]
    records = [
        good,
        {**good, "ticket_id": "12", "Notes": 'quoted, with "comma"\nand a newline', "Management": "NA"},
        {**good, "ticket_id": "13", "SLA_hours": "n/d"},
        {**good, "ticket_id": "14", "urgency_level": "high"},
        {**good, "ticket_id": "", "Urgency": " Urgency"},
        {**good, "ticket_id": "16", "is_delayed": "yes"},
        {**good, "ticket_id": "17", "is_delayed": "0.0", "delay_hours": "null", "ID_Building": "None"},
        {**good, "ticket_id": "18", "opening_month": "6.5"},
    ]
    lines = [(1, 0, ",".join(header))]
    lines += [(1, i + 1, _record(r, header)) for i, r in enumerate(records)]
    lines.append((1, len(records) + 1, "19,3,Emergency"))
    header2 = [h for h in NEEDED if h != "SLA_hours"]
    lines += [(2, 0, ",".join(header2)), (2, 1, _record(good, header2))]
    return spark.createDataFrame(lines, "export_id bigint, line_no int, line string")


def brute_force(rows):
    headers = {e: next(csv.reader(io.StringIO(line))) for e, n, line in rows if n == 0}
    accepted, rejected = {}, {}
    for e, n, line in rows:
        if n == 0:
            continue
        header = headers[e]
        if any(c not in header for c in NEEDED):
            rejected[(e, n)] = "missing_column"
            continue
        fields = next(csv.reader(io.StringIO(line)))
        if len(fields) != len(header):
            rejected[(e, n)] = "field_count"
            continue
        v = {h: (None if f in MISSING else f) for h, f in zip(header, fields)}
        ok = v["ticket_id"] is not None
        for c in ("ticket_id", "ID_Building", "urgency_level", "opening_month"):
            if v[c] is not None:
                try:
                    int(v[c])
                except ValueError:
                    ok = False
        for c in ("SLA_hours", "month_sin", "month_cos", "dow_sin", "dow_cos", "hour_sin", "hour_cos", "delay_hours"):
            if v[c] is not None:
                try:
                    float(v[c])
                except ValueError:
                    ok = False
        if v["is_delayed"] is not None and v["is_delayed"] not in FLAGS:
            ok = False
        if not ok:
            rejected[(e, n)] = "bad_value"
            continue
        accepted[(e, n)] = (int(v["ticket_id"]), v["Management"], v["Urgency"],
                            None if v["delay_hours"] is None else float(v["delay_hours"]),
                            None if v["is_delayed"] is None else FLAGS[v["is_delayed"]],
                            None if v["ID_Building"] is None else int(v["ID_Building"]))
    return accepted, rejected


def test_parse_matches_csv_module(spark):
    lines = export_lines(spark)
    parsed = exports.parse_export_lines(lines)
    accepted, rejected = brute_force([tuple(r) for r in lines.collect()])
    got_accepted = {
        (r["export_id"], r["line_no"]): (r["ticket_id"], r["management"], r["urgency"], r["delay_hours"],
                                         r["is_delayed"], r["building_id"])
        for r in exports.accepted_records(parsed).collect()
    }
    got_rejected = {(r["export_id"], r["line_no"]): r["reason"] for r in exports.quarantined_records(parsed).collect()}
    assert got_accepted == accepted
    assert got_rejected == rejected
    assert got_accepted[(1, 2)][1] is None


def test_file_validation(spark):
    lines = export_lines(spark)
    rows = {r["export_id"]: r for r in exports.export_file_validation(lines, exports.parse_export_lines(lines)).collect()}
    assert rows[1]["status"] == "loaded" and rows[1]["extra_columns"] == ["Notes", "Zone"]
    assert rows[1]["records"] == rows[1]["accepted"] + rows[1]["rejected"] == 9
    assert rows[2]["status"] == "rejected" and rows[2]["missing_columns"] == ["SLA_hours"]
    assert rows[2]["rejected"] == 1


def test_every_record_lands_once_on_the_dirty_tables(spark):
    lines = spark.read.parquet(f"{data_dir('odd')}/export_lines.parquet")
    parsed = exports.parse_export_lines(lines)
    accepted, rejected = brute_force([tuple(r) for r in lines.select("export_id", "line_no", "line").collect()])
    got_acc = {(r[0], r[1]) for r in exports.accepted_records(parsed).select("export_id", "line_no").collect()}
    got_rej = {(r[0], r[1]): r[2] for r in exports.quarantined_records(parsed).select("export_id", "line_no", "reason").collect()}
    assert got_acc == set(accepted)
    assert got_rej == rejected
    assert parsed.where(F.col("reason").isNull()).count() == len(accepted)


def test_long_quoted_field_parses(spark):
    header = ",".join(NEEDED + ["Notes"])
    # A made-up note of about 40 KB with commas, newlines and doubled quotes.
    note = ('word, "quoted" and more\n' * 1700)
    values = ["21", "3", "Urgency", "1", "el", "FM01", "5", "3", "0", "1", "0", "1", "0", "1", "2.5", "1", note]
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(values)
    lines = spark.createDataFrame([(7, 0, header), (7, 1, out.getvalue())], "export_id bigint, line_no int, line string")
    parsed = exports.parse_export_lines(lines)
    rows = exports.accepted_records(parsed).collect()
    assert len(rows) == 1 and rows[0]["ticket_id"] == 21 and rows[0]["delay_hours"] == 2.5
    fields = lines.select(exports.csv_fields("line").alias("f")).where("line_no = 1").first()["f"]
    assert fields[-1] == note


_FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tè😀1')), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(st.lists(_FIELD_TEXT, min_size=1, max_size=6), min_size=1, max_size=20))
def test_field_split_round_trips_python_csv(spark, records):
    lines = []
    for fields in records:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        lines.append((out.getvalue(),))
    df = spark.createDataFrame(lines, "line string")
    got = [r[0] for r in df.select(exports.csv_fields("line")).collect()]
    expected = [next(csv.reader(io.StringIO(line[0]))) if line[0] else [""] for line in lines]
    assert got == expected
