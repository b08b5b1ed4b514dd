"""The fitted spec and the encoders built from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slarisk.operators.features import FeatureSpec, building_dictionary, delay_shift, fit_feature_spec
from slarisk.plans import encoding

COLUMNS = (
    "ticket_id bigint, building_id bigint, urgency string, urgency_level int, macro_category string, "
    "management string, sla_hours double, delay_hours double, is_delayed int, updated_at timestamp"
)
T0 = dt.datetime(2023, 6, 7, 10, 0)


def edge_tickets(spark):
    # Seven made-up tickets with null, unknown and repeated values.
    rows = [
        (1, 3, "Emergency", 2, "el", "M1", 1.0, 10.0, 1),
        (2, 3, "Emergency", 2, "el", "M1", 1.0, -0.5, 0),
        (3, 3, "No emergency", 0, "is", None, 240.0, -200.0, 0),
        (4, 10, "Urgency", 1, None, "M2", 12.0, 50.0, 1),
        (5, 10, "Urgency", 1, "zz", "UNK", 12.0, None, None),
        (6, 101, None, 7, "el", "M2", 24.0, 0.0, 0),
        (7, None, "No emergency", 0, "is", "M1", 24.0, 30.0, 1),
    ]
    return spark.createDataFrame([r + (T0,) for r in rows], COLUMNS)


def test_spec_vocabularies_and_shift(spark):
    spec = fit_feature_spec(edge_tickets(spark))
    assert spec.contractors == ("M1", "M2", "UNK")
    assert spec.categories == ("el", "is", "zz")
    assert spec.buildings == (3, 10, 101)
    assert spec.shift == 201.0


def test_building_codes_are_numeric_positions(spark):
    tickets = edge_tickets(spark)
    spec = fit_feature_spec(tickets)
    codes = dict(tickets.select("ticket_id", spec.building_code()).collect())
    assert [codes[i] for i in (1, 4, 6, 7)] == [0, 1, 2, -1]
    assert sorted(map(tuple, building_dictionary(tickets).collect())) == [(3, 0), (10, 1), (101, 2)]
    unseen = spark.createDataFrame([(9999,), (None,)], "building_id bigint").select(spec.building_code())
    assert [r[0] for r in unseen.collect()] == [-1, -1]


def test_delay_shift_even_when_least_delay_is_positive(spark):
    df = spark.createDataFrame([(5.0,), (7.5,), (None,)], "delay_hours double")
    assert tuple(delay_shift(df).first()) == (5.0, 6.0)
    empty = spark.createDataFrame([(None,)], "delay_hours double")
    assert tuple(delay_shift(empty).first()) == (None, None)


def test_indicators_keep_every_entry(spark):
    tickets = edge_tickets(spark)
    spec = fit_feature_spec(tickets)
    contractors = {r["ticket_id"]: r for r in encoding.contractor_indicators(tickets, spec).collect()}
    assert contractors[3]["contractor"] == "UNK" and contractors[3]["indicators"] == [0, 0, 1]
    assert contractors[5]["indicators"] == [0, 0, 1]
    assert all(sum(r["indicators"]) == 1 for r in contractors.values())
    categories = {r["ticket_id"]: r["indicators"] for r in encoding.category_indicators(tickets, spec).collect()}
    assert categories[4] == [0, 0, 0]
    assert categories[5] == [0, 0, 1]


def test_spec_round_trip(spark, tmp_path):
    spec = FeatureSpec((" FM01", "FM01", "UNK"), ("el",), (3, 10, 101), 235.75)
    spec.save(spark, str(tmp_path / "spec"))
    assert FeatureSpec.load(spark, str(tmp_path / "spec")) == spec


def test_management_is_never_overwritten(spark):
    tickets = edge_tickets(spark)
    spec = fit_feature_spec(tickets)
    assert tickets.where(F.col("management").isNull()).count() == 1
    assert spec.contractors.count("UNK") == 1
