"""Exports against the history: the audit names what differs, and completion never mixes sources."""

from __future__ import annotations

from pyspark.sql import functions as F

from data_folders import data_dir
from slarisk import jobs
from slarisk.plans.context import TicketData
from slarisk.plans.export_history import VALUE_COLUMNS, complete_history, reconcile
from slarisk.sources import exports


def _accepted(spark, folder, name):
    return exports.accepted_records(exports.parse_export_lines(getattr(TicketData(spark, folder), name)))


def test_audit_names_changed_columns(spark):
    current = TicketData(spark, data_dir("odd")).current
    records = _accepted(spark, data_dir("odd"), "history_export_lines").cache()
    before = {(r.export_id, r.line_no): r for r in reconcile(records, current).collect()}
    assert len(before) == records.count()
    changed = records.withColumns({"delay_hours": F.coalesce("delay_hours", F.lit(0.0)) + 0.25, "urgency": F.concat(F.coalesce("urgency", F.lit("")), F.lit(" "))})
    for r in reconcile(changed, current).where("status <> 'missing'").collect():
        expected = set(before[r.export_id, r.line_no].differing_columns) | {"delay_hours", "urgency"}
        assert r.differing_columns == sorted(expected) and r.status == "differs"
    unknown = reconcile(records.withColumn("ticket_id", F.lit(-1).cast("long")), current)
    assert {(r.status, tuple(r.differing_columns)) for r in unknown.collect()} == {("missing", ())}


def test_completed_history_matches_pandas(spark):
    folder = data_dir("odd")
    current = TicketData(spark, folder).current
    tables = [_accepted(spark, folder, n) for n in ("history_export_lines", "export_lines")]
    best = {}
    for i, table in enumerate(tables):
        for r in table.collect():
            order = (r.export_id, r.line_no, -i)
            if r.ticket_id not in best or order > best[r.ticket_id][0]:
                best[r.ticket_id] = (order, r)
    expected = {t: ("export", r) for t, (_, r) in best.items()}
    for r in current.collect():
        if r.closed_at is not None or r.ticket_id not in best:
            expected[r.ticket_id] = ("history", r)
    got = complete_history(current, tables).collect()
    assert len(got) == len(expected)
    for row in got:
        source, values = expected[row.ticket_id]
        assert row.source == source and all(row[c] == values[c] for c in VALUE_COLUMNS)


def test_a_record_with_a_tickets_values_scores_as_that_ticket(spark):
    from slarisk.operators import scoring

    d = TicketData(spark, data_dir("sf0.001"))
    records = _accepted(spark, data_dir("sf0.001"), "history_export_lines")
    same = reconcile(records, d.current).where("status = 'agrees'").select("export_id", "line_no")
    exported = scoring.score(records.join(same, ["export_id", "line_no"]), d.models).select("ticket_id", F.col("rps").alias("exported"))
    both = exported.join(d.scored.select("ticket_id", "rps"), "ticket_id")
    assert both.count() > 100
    assert both.where("not exported <=> rps").count() == 0
    assert jobs.score_ticket_exports(spark, data_dir("sf0.001")).count() == _accepted(spark, data_dir("sf0.001"), "export_lines").count()
