"""Invariants of the jobs: slices, partitioning, request-versus-ticket scoring and plan shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from data_folders import data_dir
from slarisk import jobs
from slarisk.operators import scoring
from slarisk.plans import buildings, portfolio, quality, requests
from slarisk.plans.context import TicketData
from slarisk.sinks import read_table


@pytest.fixture(scope="module")
def odd(spark):
    return TicketData(spark, data_dir("odd"))


def test_scores_do_not_depend_on_partitioning(spark, odd):
    cols = ["ticket_id", "pred_proba", "pred_delay_log", "rps"]
    a = scoring.score(odd.current, odd.models).select(*cols).collect()
    b = scoring.score(odd.current.repartition(7, "building_id"), odd.models).select(*cols).collect()
    assert_same_rows([tuple(r) for r in a], [tuple(r) for r in b], "repartitioned")


def test_building_slice_equals_slice_of_all_buildings(spark, odd):
    scored = odd.scored
    busiest = buildings.busiest_building(odd.current)
    for report in (
        lambda b: buildings.building_vs_portfolio(scored, b),
        lambda b: buildings.top_risk_tickets(scored, 10, b),
        lambda b: buildings.contractor_performance(scored, 5, b),
        lambda b: buildings.building_top_categories(scored, 8, b),
        lambda b: buildings.buildings_by_volume(scored, b),
    ):
        whole = report(None).where(F.col("building_id") == busiest)
        assert_same_rows([tuple(r) for r in report(busiest).collect()], [tuple(r) for r in whole.collect()], "slice")


def test_a_request_with_a_tickets_values_scores_as_that_ticket(spark, odd):
    labels = {0.75: "45 min (0.75h)", 1.0: "60 min (1h)", 2.0: "120 min (2h)", 3.0: "3h", 5.0: "5h",
              12.0: "12h", 24.0: "24h", 240.0: "10 days (240h)"}
    label = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    level = F.create_map(F.lit(0), F.lit("No emergency"), F.lit(1), F.lit("Urgency"), F.lit(2), F.lit("Emergency"))
    # Tickets whose stored cyclic values equal the formula, as the history promises.
    as_requests = odd.current.where(
        F.col("sla_hours").isNotNull() & F.col("urgency_level").isin(0, 1, 2)
    ).select(
        F.col("ticket_id").alias("request_id"),
        F.element_at(level, F.col("urgency_level")).alias("urgency"),
        F.element_at(label, F.col("sla_hours")).alias("sla_label"),
        "macro_category", "management", "building_id", "opening_hour", "opening_month", "opening_dow",
    )
    req = requests.score_requests(as_requests, odd.models).select("request_id", "pred_proba", "rps")
    tic = odd.scored.select(F.col("ticket_id").alias("request_id"), "pred_proba", "rps")
    joined = req.alias("r").join(tic.alias("t"), "request_id")
    mismatched = joined.where(F.abs(F.col("r.pred_proba") - F.col("t.pred_proba")) > 1e-12).count()
    assert joined.count() > 1000
    assert mismatched == 0


def test_scoring_adds_no_shuffle_and_reports_stay_in_the_jvm(spark, odd):
    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange")

    assert exchanges(odd.scored) == exchanges(odd.current)
    for report in (portfolio.delay_by_urgency, portfolio.portfolio_summary, portfolio.urgency_category_month_rollup):
        plan = report(odd.current)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_version_report_matches_pandas(spark, odd):
    tickets = odd.tickets
    got = {r["ticket_id"]: r for r in quality.ticket_version_report(tickets).collect()}
    pdf = tickets.toPandas()
    others = [c for c in pdf.columns if c not in ("ticket_id", "updated_at")]
    expected = {}
    for tid, g in pdf.groupby("ticket_id"):
        if len(g) < 2:
            continue
        whole = g.astype(object).where(g.notna(), None).apply(lambda r: tuple(r), axis=1)
        changed = sorted(c for c in others if g[c].astype(object).where(g[c].notna(), "<null>").nunique() > 1)
        expected[tid] = (len(g), g["updated_at"].nunique(), len(g) - whole.nunique(), changed)
    assert set(got) == set(expected)
    for tid, (rows, versions, repeats, changed) in expected.items():
        r = got[tid]
        assert (r["rows"], r["versions"], r["exact_repeats"], r["changed_columns"]) == (rows, versions, repeats, changed)


def test_portfolio_refresh_reruns_overwrite(spark, tmp_path):
    folder = data_dir("sf0.001")
    first = jobs.portfolio_analytics_refresh(spark, folder).collect()
    again = jobs.portfolio_analytics_refresh(spark, folder).collect()
    assert first == again
    written = read_table(spark, jobs.area(spark, folder, "portfolio", "delay_by_urgency"))
    assert written.count() == portfolio.delay_by_urgency(TicketData(spark, folder).current).count()


def test_large_registers_use_a_join_with_the_same_codes(spark, odd, monkeypatch):
    from slarisk.operators import features

    cols = ["ticket_id", "pred_proba", "pred_delay_log", "rps"]
    expected = [tuple(r) for r in scoring.score(odd.current, odd.models).select(*cols).collect()]
    unseen_expected = [tuple(r) for r in requests.unseen_request_values(odd.requests, odd.spec).collect()]
    for module in (features, scoring, requests):
        monkeypatch.setattr(module, "MAP_LITERAL_LIMIT", 10)
    got = [tuple(r) for r in scoring.score(odd.current, odd.models).select(*cols).collect()]
    assert_same_rows(got, expected, "join path")
    unseen = [tuple(r) for r in requests.unseen_request_values(odd.requests, odd.spec).collect()]
    assert_same_rows(unseen, unseen_expected, "unseen via join")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes_at_scale(spark, odd):
    # The dedup keeps one row per ticket on the map side and reads only the used columns.
    dedup = _plan(portfolio.delay_by_urgency(odd.current))
    assert "WindowGroupLimit" in dedup and "Partial" in dedup
    assert "description" not in dedup
    # Per-building top-k is limited before its shuffle, and scoring runs once.
    top = _plan(buildings.top_risk_tickets(odd.scored, 10))
    assert top.count("ArrowEvalPython") == 1 and "WindowGroupLimit" in top
    # The portfolio baseline comes from the same pass as the buildings: one scoring, no subquery.
    vs = _plan(buildings.building_vs_portfolio(odd.scored))
    assert vs.count("ArrowEvalPython") == 1 and "Subquery" not in vs and "CartesianProduct" not in vs


def test_reports_read_the_history_once(spark, odd):
    from slarisk.plans import encoding

    for report in (encoding.dimension_values(odd.current), portfolio.daily_open_backlog(odd.current), quality.ticket_version_report(odd.tickets)):
        assert _plan(report).split("== Initial Plan ==")[-1].count("FileScan parquet") == 1
    # Both models take their features in one call.
    assert _plan(scoring.score(odd.tickets, odd.models)).count("ensemble_margins(") == 1
