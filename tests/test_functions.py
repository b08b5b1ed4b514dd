"""Column rules at their boundaries: bands, actions, lookups and the null-keeping floor."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from slarisk.functions import bands, lookups
from slarisk.functions.measures import breach_rate, flagged_tickets, mean_floored_delay


def _one_col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_risk_band_boundaries(spark):
    df = _one_col(spark, [0.399, 0.4, 0.699, 0.7, None, float("nan")], "double")
    got = [r[0] for r in df.select(bands.risk_band("x")).collect()]
    assert got == ["low", "medium", "medium", "high", None, None]


def test_rps_band_boundaries(spark):
    df = _one_col(spark, [50.0, 50.01, 200.0, 200.01, 0.0, None, float("nan")], "double")
    got = [r[0] for r in df.select(bands.rps_band("x")).collect()]
    assert got == ["low", "medium", "medium", "high", "low", None, None]


def test_action_hours_follow_the_sla(spark):
    df = spark.createDataFrame([(0.7, 12.0), (0.4, 12.0), (0.1, 12.0), (0.9, None), (None, 12.0)], "p double, sla double")
    got = df.select(
        bands.recommended_action("p"), bands.checkpoint_hours("p", "sla"), bands.escalate_hours("p", "sla")
    ).collect()
    assert tuple(got[0]) == ("proactive_intervention", 4.0, None)
    assert got[1][0] == "standard_monitoring" and got[1][1] is None and math.isclose(got[1][2], 8.4)
    assert tuple(got[2]) == ("routine_handling", None, None)
    assert tuple(got[3]) == ("proactive_intervention", None, None)
    assert tuple(got[4]) == (None, None, None)


def test_lookups_compare_text_exactly(spark):
    urg = _one_col(spark, ["No emergency", "Urgency", "Emergency", " Urgency", "emergency", None], "string")
    assert [r[0] for r in urg.select(lookups.urgency_level("x")).collect()] == [0, 1, 2, None, None, None]
    sla = _one_col(spark, ["45 min (0.75h)", "10 days (240h)", "12 h", "48h", "", None], "string")
    assert [r[0] for r in sla.select(lookups.sla_label_hours("x")).collect()] == [0.75, 240.0, None, None, None, None]
    cat = _one_col(spark, ["el", "EL", "el ", "zz", None], "string")
    assert [r[0] for r in cat.select(lookups.category_name("x")).collect()] == [
        "Electrical", "General", "General", "General", None,
    ]
    lvl = _one_col(spark, [0, 1, 2, 3, None], "int")
    assert [r[0] for r in lvl.select(lookups.urgency_multiplier("x")).collect()] == [1.0, 1.5, 2.0, None, None]


def test_mean_delay_skips_nulls_instead_of_flooring_them(spark):
    # Delays and flags of seven made-up tickets: the open one has neither.
    rows = [(10.0, 1), (-0.5, 0), (-200.0, 0), (50.0, 1), (None, None), (0.0, 0), (30.0, 1)]
    df = spark.createDataFrame(rows, "delay_hours double, is_delayed int")
    got = df.agg(mean_floored_delay(), breach_rate(), flagged_tickets()).first()
    assert got[0] == pytest.approx(15.0)
    assert got[1] == pytest.approx(50.0)
    assert got[2] == 6
    wrong = df.agg(F.avg(F.greatest(F.col("delay_hours"), F.lit(0.0)))).first()[0]
    assert wrong == pytest.approx(90.0 / 7)


def test_risk_report_shows_percentages_and_whole_numbers(spark):
    from slarisk.plans.buildings import format_risk_report

    row = (7, 1, 11, "Urgency", "el", None, 12.0, -0.25, 0.98765, 2.5, 3.5)
    columns = "building_id long, rank int, ticket_id long, urgency string, macro_category string, management string, "
    columns += "sla_hours double, delay_hours double, pred_proba double, pred_delay_hours double, rps double"
    shown = format_risk_report(spark.createDataFrame([row, (7, 2, 12) + (None,) * 8], columns)).collect()
    assert tuple(shown[0]) == (7, 1, 11, "Urgency", "el", None, 12.0, -0.25, "98.8%", 2.0, 4.0)
    assert tuple(shown[1]) == (7, 2, 12) + (None,) * 8
