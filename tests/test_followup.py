"""Reports by day and by monthly load."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from compare import assert_same_rows
from slarisk import jobs
from slarisk.plans.context import TicketData

UTC = datetime.timezone.utc


def test_escalations_follow_the_recommendation(spark, odd_dir):
    d = TicketData(spark, odd_dir)
    last = d.tickets.agg(F.max("updated_at")).first()[0]
    expected = []
    for r in d.scored.select("ticket_id", "opened_at", "closed_at", "sla_hours", "pred_proba").collect():
        if r.sla_hours is None or r.sla_hours != r.sla_hours or r.pred_proba < 0.4:
            continue
        due = r.opened_at + datetime.timedelta(hours=r.sla_hours / 3 if r.pred_proba >= 0.7 else 0.7 * r.sla_hours)
        if due <= last and (r.closed_at is None or r.closed_at > due):
            expected.append((due.date(), r.ticket_id, due, "proactive_intervention" if r.pred_proba >= 0.7 else "standard_monitoring"))
    got = jobs.escalation_report(spark, odd_dir).select("report_date", "ticket_id", "due_at", "action").collect()
    assert expected and sorted(map(tuple, got)) == sorted(expected)


def test_last_month_equals_the_whole_report(spark, small_dir):
    reports = jobs.monthly_building_reports(spark, small_dir)
    last = reports.agg(F.max("load_month")).first()[0]
    got = reports.where(F.col("load_month") == F.lit(last)).drop("load_month")
    expected = jobs.building_vs_portfolio(spark, small_dir)
    assert got.columns == expected.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], "last month")
